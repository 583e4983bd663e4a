"""DuckDB reference queries for the audit jobs."""

from panelcast.plans.ingest_sql import LIST_SERIES_TICKERS_SQL, valid_pages_sql
from panelcast.plans.panels_sql import build_latest_candles_sql
from panelcast.plans.reports_sql import FORECAST_PNL_SQL

TRADE_DOWNLOAD_AUDIT_SQL = f"""
WITH RECURSIVE opened AS (
    SELECT page_id, ticker, request_cursor, coalesce(json_array_length(body, '$.trades'), 0)::BIGINT AS n,
           if(n > 0, nullif(body ->> 'cursor', ''), NULL) AS next_cursor
    FROM {valid_pages_sql("trade_pages")}),
linked AS (
    SELECT *, (SELECT min(b.page_id) FROM opened b
               WHERE b.ticker = a.ticker AND b.request_cursor = a.next_cursor AND b.page_id > a.page_id) AS next_id
    FROM opened a),
walk AS (
    SELECT page_id AS first_page_id, ticker, page_id, next_id, next_cursor, 1::BIGINT AS n_pages, n AS n_trades
    FROM linked WHERE coalesce(request_cursor, '') = ''
    UNION ALL
    SELECT first_page_id, l.ticker, l.page_id, l.next_id, l.next_cursor, n_pages + 1, n_trades + l.n
    FROM walk JOIN linked l ON l.page_id = walk.next_id)
SELECT first_page_id, ticker, if(next_cursor IS NULL, 'complete', 'broken') AS status,
       page_id AS last_page_id, n_pages, n_trades, next_cursor AS resume_cursor
FROM walk WHERE next_id IS NULL
"""

LISTING_COVERAGE_SQL = f"""
WITH listed AS (SELECT DISTINCT ticker, true AS seen FROM ({LIST_SERIES_TICKERS_SQL})),
candle_days AS (SELECT DISTINCT ticker, ts::DATE AS bar_date FROM candles),
quoted AS (SELECT ticker, count(*) AS days FROM candle_days GROUP BY 1),
traded AS (
    SELECT t.ticker, count(DISTINCT trade_id) AS n, count(DISTINCT trade_id) FILTER (c.ticker IS NULL) AS orphans
    FROM trades t LEFT JOIN candle_days c ON c.ticker = t.ticker AND c.bar_date = t.ts::DATE GROUP BY 1)
SELECT ticker, seen IS NOT NULL AS is_listed, coalesce(days, 0) AS n_candle_days, coalesce(n, 0) AS n_trades,
       coalesce(orphans, 0) AS n_orphan_trades,
       CASE WHEN seen IS NULL THEN 'unlisted' WHEN days IS NULL AND n IS NULL THEN 'no_data'
            WHEN days IS NULL THEN 'no_candles' WHEN n IS NULL THEN 'no_trades' ELSE 'covered' END AS status
FROM listed FULL JOIN quoted USING (ticker) FULL JOIN traded USING (ticker)
"""

CANDLE_QUALITY_AUDIT_SQL = f"""
WITH counted AS (
    SELECT ticker, count(*) AS n_rows, count(DISTINCT ts::DATE) AS n_days,
           n_rows - count(DISTINCT candle_id) AS n_repeats, count(DISTINCT candle_id) - n_days AS n_superseded
    FROM candles GROUP BY 1),
gaps AS (
    SELECT *, bar_date - lag(bar_date) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS gap
    FROM ({build_latest_candles_sql("candles")}))
SELECT counted.*,
       count(*) FILTER (coalesce(if(isnan(mean_dollars), NULL, mean_dollars), 0) = 0) AS n_no_price,
       count(*) FILTER (high_dollars < low_dollars AND NOT isnan(low_dollars)) AS n_bad_range,
       count(*) FILTER (ts != date_trunc('day', ts)) AS n_off_midnight,
       max(bar_date) - min(bar_date) + 1 - count(*) AS n_missing_days, coalesce(max(gap), 0) AS longest_gap
FROM counted JOIN gaps USING (ticker) GROUP BY ALL
"""

CANDLE_TRADE_RECONCILIATION_SQL = f"""
WITH summed AS (
    SELECT c.ticker, c.bar_date, coalesce(if(isnan(c.volume), NULL, c.volume), 0) AS volume,
           count(trade_id) AS n_trades, coalesce(sum(if(isnan(count_fp), NULL, count_fp)), 0) AS traded
    FROM ({build_latest_candles_sql("candles")}) c
    LEFT JOIN (SELECT DISTINCT * FROM trades) t
        ON t.ticker = c.ticker AND t.ts > c.ts - INTERVAL 24 HOURS AND t.ts <= c.ts
    GROUP BY 1, 2, 3)
SELECT *, CASE WHEN abs(traded - volume) < 0.005 THEN 'match' WHEN traded < volume THEN 'trades_short'
               ELSE 'trades_over' END AS status
FROM summed
"""

FORECAST_LOOKAHEAD_AUDIT_SQL = f"""
WITH filings AS (
    SELECT forecaster, ticker, bar_date, arg_max(filed_at, forecast_id) AS filed_at FROM forecasts GROUP BY ALL),
days AS (
    SELECT ticker, ts::DATE AS day, arg_max(received_at, candle_id) AS settled_at, min(received_at) AS exposed_at
    FROM candles GROUP BY ALL),
filed AS (FROM ({FORECAST_PNL_SQL}) JOIN filings USING (forecaster, ticker, bar_date))
SELECT forecaster, count(*) AS n_forecasts, count(*) FILTER (day IS NULL) AS n_open,
       count(*) FILTER (filed_at > settled_at) AS n_lookahead, count(*) FILTER (filed_at > exposed_at) AS n_exposed,
       n_lookahead / nullif(n_forecasts - n_open, 0) AS lookahead_share,
       coalesce(sum(pnl) FILTER (filed_at > settled_at), 0) AS lookahead_pnl
FROM filed ASOF LEFT JOIN days ON filed.ticker = days.ticker AND bar_date < day GROUP BY 1
"""
