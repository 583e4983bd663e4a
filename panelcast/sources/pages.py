"""Parse raw JSON responses from the exchange into typed records.

The ``parse_*`` functions support batch and streaming DataFrames and parse each payload once. They return
one row per record and one per invalid page. Both include ``QUARANTINE_COLUMNS``: ``reason`` is null for
a valid record; otherwise ``content`` holds the rejected record or the page's payload.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    CANDLE_VALUE_COLUMNS,
    DOLLAR_COLUMNS,
    TRADE_COLUMNS,
    TRADE_VALUE_COLUMNS,
    build_schema_ddl,
)
from panelcast.functions.numbers import parse_number
from panelcast.functions.times import parse_epoch_seconds, parse_instant

QUARANTINE_COLUMNS = (
    "source_table",
    "page_id",
    "subject",
    "http_status",
    "reason",
    "content",
)

# Numeric fields are read as strings: they may be quoted or unquoted, and one bad value must not invalidate the page.
_CANDLE_STRUCT = f"STRUCT<end_period_ts STRING, price STRUCT<{build_schema_ddl(DOLLAR_COLUMNS, 'STRING')}>, volume STRING>"
_TRADE_STRUCT = f"STRUCT<trade_id STRING, created_time STRING, taker_side STRING, {build_schema_ddl(TRADE_VALUE_COLUMNS, 'STRING')}>"

PAYLOAD_SCHEMAS = {
    "market_pages": "markets ARRAY<STRUCT<ticker STRING>>",
    "candle_pages": f"markets ARRAY<STRUCT<market_ticker STRING, candlesticks ARRAY<{_CANDLE_STRUCT}>>>",
    "ticker_pages": f"candlesticks ARRAY<{_CANDLE_STRUCT}>",
    "trade_pages": f"trades ARRAY<{_TRADE_STRUCT}>, cursor STRING",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_payloads(pages: DataFrame, source_table: str) -> DataFrame:
    """Add the parsed ``body`` to valid pages, and ``reason`` and ``content`` to invalid ones."""
    # from_json ignores trailing text after the first value, so wrap the payload in an envelope to make that an error.
    # The envelope is an array with the payload's digest as a sentinel at both ends, which the payload cannot forge.
    sentinel = F.format_string('{"seal":"%s"}', "digest")
    envelope = F.from_json(
        F.concat(
            F.lit('{"bodies":['),
            sentinel,
            F.lit(","),
            "payload",
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        f"bodies ARRAY<STRUCT<{PAYLOAD_SCHEMAS[source_table]}, seal STRING>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )
    reason = F.expr("""CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status != 200 THEN 'http_error'
                WHEN corrupt IS NULL AND get(bodies, 0).seal = digest AND get(bodies, 2).seal = digest
                    AND get(bodies, 1) IS NOT NULL THEN NULL
                ELSE 'malformed_payload' END""")
    parsed = pages.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "envelope", _evaluate_once(envelope)
    )
    validated = parsed.select("*", "envelope.*").withColumn("reason", reason)
    return validated.select(
        *pages.columns,
        F.lit(source_table).alias("source_table"),
        F.col("ticker" if "ticker" in pages.columns else "series_ticker").alias(
            "subject"
        ),
        "reason",
        F.expr("IF(reason IS NULL, NULL, payload) AS content"),
        F.expr("IF(reason IS NULL, get(bodies, 1), NULL) AS body"),
    )


def parse_market_pages(pages: DataFrame) -> DataFrame:
    """Return one row per listing page, with its ``tickers`` in page order."""
    parsed = parse_payloads(pages, "market_pages")
    tickers = F.array_compact("body.markets.ticker").alias("tickers")
    return parsed.select(*QUARANTINE_COLUMNS, "series_ticker", tickers)


def parse_candle_pages(pages: DataFrame) -> DataFrame:
    """Parse multi-ticker responses into one row per candle."""
    markets = parse_payloads(pages, "candle_pages").select(
        *QUARANTINE_COLUMNS,
        F.posexplode_outer("body.markets").alias("market_no", "market"),
    )
    return _flatten_candles(
        markets.withColumn("ticker", F.col("market.market_ticker")),
        "market.candlesticks",
    )


def parse_ticker_pages(pages: DataFrame) -> DataFrame:
    """Parse single-ticker responses into one row per candle."""
    return _flatten_candles(
        parse_payloads(pages, "ticker_pages").withColumn("market_no", F.lit(0)),
        "body.candlesticks",
    )


def parse_trade_pages(pages: DataFrame, require_id: bool = False) -> DataFrame:
    """Return one row per trade, tagged with the requested ticker."""
    trades = parse_payloads(pages, "trade_pages").select(
        *QUARANTINE_COLUMNS,
        "ticker",
        F.posexplode_outer("body.trades").alias("trade_no", "record"),
    )
    validated = _parse_trade(F.col("record"), require_id).add_to(
        trades.filter("reason IS NOT NULL OR trade_no >= 0")
    )
    return validated.select(*QUARANTINE_COLUMNS, "trade_no", *TRADE_COLUMNS)


PARSERS = {
    "market_pages": parse_market_pages,
    "candle_pages": parse_candle_pages,
    "ticker_pages": parse_ticker_pages,
    "trade_pages": parse_trade_pages,
}


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records, dropping all quarantine columns except ``page_id``."""
    return records.filter("reason IS NULL").drop(
        *(name for name in QUARANTINE_COLUMNS if name != "page_id")
    )


def faults(records: DataFrame) -> DataFrame:
    """Return the quarantine rows for invalid pages and rejected records."""
    return records.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def faulty_pages(pages: DataFrame, source_table: str) -> DataFrame:
    """Return one row per page that is invalid or contains rejected records, with its raw payload.

    Rejected records are counted within each page's row to avoid shuffling payloads.
    """
    n_rejected = F.when(
        F.isnull("reason"), _count_rejected(F.col("body"), source_table)
    ).cast("bigint")
    pages_with_counts = parse_payloads(pages, source_table).withColumn(
        "n_rejected", _evaluate_once(n_rejected)
    )
    reason = "nvl(reason, 'bad_records') AS reason"
    return pages_with_counts.filter("reason IS NOT NULL OR n_rejected > 0").selectExpr(
        "source_table",
        "page_id",
        "subject",
        "http_status",
        reason,
        "n_rejected",
        "payload",
    )


def get_listed_tickers(listings: DataFrame) -> DataFrame:
    """Return the distinct (series, ticker) pairs from parsed listing pages."""
    return listings.select(
        "series_ticker", F.explode("tickers").alias("ticker")
    ).distinct()


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is not inlined into each downstream filter."""
    return F.explode(F.array(expr))


@dataclass(frozen=True)
class _ParsedRecord:
    """A record's typed ``values`` and validation rules. ``required`` maps each non-nullable field to its rejection
    reason. ``texts`` holds the raw strings of numeric fields, which may be null but must parse if present.
    """

    values: Mapping[str, Column]
    required: Mapping[str, str]
    texts: Mapping[str, Column]

    def fault(self) -> Column:
        parse_failures = [
            text.isNotNull() & self.values[name].isNull()
            for name, text in self.texts.items()
        ]
        return F.coalesce(
            *(
                F.when(self.values[name].isNull(), reason)
                for name, reason in self.required.items()
            ),
            F.when(reduce(operator.or_, parse_failures), "unreadable_number"),
        )

    def add_to(self, records: DataFrame) -> DataFrame:
        """Add the typed values as columns, and set ``reason`` and ``content`` on rejected records."""
        reason = replace(
            self, values={name: F.col(name) for name in self.values}
        ).fault()
        content = F.coalesce(
            "content",
            F.when(reason.isNotNull() & F.isnotnull("record"), F.to_json("record")),
        )
        return records.withColumns(self.values).withColumns(
            {"content": content, "reason": F.coalesce("reason", reason)}
        )


def _parse_candle(record: Column, ticker: Column) -> _ParsedRecord:
    raw_values = {
        **{name: record.price[name] for name in DOLLAR_COLUMNS},
        "volume": record.volume,
    }
    values = {name: parse_number(text) for name, text in raw_values.items()}
    values |= {"ticker": ticker, "ts": parse_epoch_seconds(record.end_period_ts)}
    return _ParsedRecord(
        values, {"ticker": "no_ticker", "ts": "unreadable_time"}, raw_values
    )


def _parse_trade(record: Column, require_id: bool = False) -> _ParsedRecord:
    raw_values = {name: record[name] for name in TRADE_VALUE_COLUMNS}
    values = {name: parse_number(text) for name, text in raw_values.items()} | {
        "trade_id": record.trade_id.try_cast("bigint"),
        "ts": parse_instant(record.created_time),
        "taker_side": record.taker_side,
    }
    return _ParsedRecord(
        values,
        {
            "ts": "unreadable_time",
            **({"trade_id": "no_trade_id"} if require_id else {}),
        },
        raw_values,
    )


def _is_quoted(candle: Column) -> Column:
    """Check for a price. The exchange omits it on days without quotes; those candles are dropped, not quarantined."""
    return candle.price.isNotNull()


def _flatten_candles(markets: DataFrame, candles_col: str) -> DataFrame:
    record = F.col("record")
    candles = markets.select(
        *QUARANTINE_COLUMNS,
        "market_no",
        "ticker",
        F.posexplode_outer(candles_col).alias("candle_no", "record"),
    )
    validated = _parse_candle(record, F.col("ticker")).add_to(
        candles.filter(F.isnotnull("reason") | _is_quoted(record))
    )
    # As in the stored table, a later version of a candle has a higher candle_id.
    candle_id = F.expr(
        "(CAST(page_id AS DECIMAL(19)) * 100000000 + market_no) * 100000000 + candle_no"
    )
    return validated.withColumns(
        {"volume": F.zeroifnull("volume"), "candle_id": candle_id}
    ).select(
        *QUARANTINE_COLUMNS,
        "market_no",
        "candle_no",
        "candle_id",
        "ticker",
        "ts",
        *CANDLE_VALUE_COLUMNS,
    )


def _count_rejected(body: Column, source_table: str) -> Column:
    def count_rejected_candles(candles: Column, ticker: Column) -> Column:
        rejected = F.filter(
            candles,
            lambda c: _is_quoted(c) & _parse_candle(c, ticker).fault().isNotNull(),
        )
        return F.zeroifnull(F.array_size(rejected))

    if source_table == "candle_pages":
        return F.aggregate(
            body.markets,
            F.lit(0),
            lambda acc, m: acc
            + count_rejected_candles(m.candlesticks, m.market_ticker),
        )
    if source_table == "ticker_pages":
        return count_rejected_candles(body.candlesticks, F.col("ticker"))
    if source_table == "trade_pages":
        return F.array_size(
            F.filter(body.trades, lambda trade: _parse_trade(trade).fault().isNotNull())
        )
    return F.lit(0)
