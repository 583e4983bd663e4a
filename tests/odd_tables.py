"""Edge-case rows to add to the test tables. All names, payloads and errors are synthetic."""

from __future__ import annotations

import itertools
import json
import math
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.columns import DOLLAR_COLUMNS, feature_names
from panelcast.sources.catalog import SCHEMAS
from tests.support import utc

N_FILES = 3
N_DAYS = 100
LAST_DAY = utc("2026-03-01")
NOW = utc("2026-03-04")

EDGE_CASE_TICKERS = (
    "NODASH",
    "-NOSERIES",
    "",
    " PAD -X ",
    'CSV-a"b,c\\',
    "CSV-a\nb\r\nc\r",
    "Ä/ö-\U0001f600" + "ß" * 11,
    "Ä/ö-～",
    "Ä_ö-shares a folder",
    "007=%2F*-x",
)
FLAT_TICKER = "FLAT-1"

EDGE_CASE_NUMERIC_STRINGS = (
    " +1.5e-2 ",
    ".5",
    "5.",
    "-0",
    "1e999",
    "0x10",
    "1d",
    "1\n",
    "\t1",
    "١",
    "",
    ".",
    "1e",
    None,
)

RowsByTable = dict[str, list[dict]]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    extra_rows: RowsByTable = defaultdict(list)
    rng = random.Random(7)
    for ticker in (*EDGE_CASE_TICKERS, FLAT_TICKER):
        _add_ticker_history(extra_rows, ticker, rng)
    _add_pages(extra_rows)
    _add_serving_rows(extra_rows, rng)
    _add_run_log_rows(extra_rows)
    for name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        rows_with_ids = [
            {source_table.column_names[0]: row_id, **row}
            for row_id, row in enumerate(extra_rows[name], 1)
        ]
        if name in ("trades", "candles", "forecasts", "observations", "run_log"):
            rows_with_ids += rows_with_ids[::9]
        rows = source_table.to_pylist() + rows_with_ids
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(N_FILES):
            pq.write_table(
                pa.Table.from_pylist(rows[part::N_FILES], source_table.schema),
                table_dir / f"{part}.parquet",
            )


def _add_ticker_history(
    extra_rows: RowsByTable, ticker: str, rng: random.Random
) -> None:
    price = 0.5
    for days_ago in range(N_DAYS, -1, -1):
        ts = LAST_DAY - timedelta(days=days_ago)
        if ticker != FLAT_TICKER:
            price = min(0.98, max(0.02, price + rng.uniform(-0.03, 0.03)))
        # Some candles arrive exactly at a serving run's noon cutoff, and some arrive weeks late.
        received_at = ts + rng.choice(
            [timedelta(minutes=5)] * 30 + [timedelta(hours=12), timedelta(days=35)]
        )
        candle = {
            "ticker": ticker,
            "ts": ts,
            "received_at": received_at,
            **dict.fromkeys(DOLLAR_COLUMNS, price),
        }
        extra_rows["candles"].append(
            {**candle, "volume": rng.choice([3.0, None, math.nan])}
        )
        if ticker == "NODASH" and days_ago == 45:
            revision = {
                "ts": ts + timedelta(hours=4),
                "mean_dollars": math.nan,
                "received_at": LAST_DAY,
            }
            extra_rows["candles"].append({**candle, **revision})
        for side, hours in (
            ("yes", 0),
            ("no", 12),
            (rng.choice(["YES", None, "no "]), 12),
        ):
            traded_at = ts + timedelta(hours=hours)
            delay = rng.choice(
                [timedelta(0), timedelta(hours=2), timedelta(hours=2, microseconds=1)]
            )
            timestamps = {"ts": traded_at, "received_at": traded_at + delay}
            prices = {"yes_price_dollars": price, "no_price_dollars": 1 - price}
            count = float(rng.randint(1, 9))
            extra_rows["trades"].append(
                {
                    "ticker": ticker,
                    "taker_side": side,
                    "count_fp": count,
                    **timestamps,
                    **prices,
                }
            )
        for forecaster in ("candidate", "odd/one ", "candidate")[: rng.randint(1, 3)]:
            expected_return = rng.choice(
                [rng.uniform(-0.1, 0.1)] * 5 + [0.0, None, math.nan]
            )
            forecast = {
                "bar_date": ts.date(),
                "expected_return": expected_return,
                "filed_at": ts,
            }
            extra_rows["forecasts"].append(
                {"forecaster": forecaster, "ticker": ticker, **forecast}
            )


def _add_pages(extra_rows: RowsByTable) -> None:
    def add_page(
        table: str, body: object, status: int | None = 200, **overrides
    ) -> None:
        payload = body if isinstance(body, str | None) else json.dumps(body)
        page = {
            "series_ticker": "ODD",
            "ticker": "ODD-1",
            "http_status": status,
            "payload": payload,
        }
        extra_rows[table].append({**page, "fetched_at": NOW, **overrides})

    for table in ("market_pages", "candle_pages", "ticker_pages", "trade_pages"):
        for payload in (
            "{}",
            "{} {}",
            "{}}",
            "[{}]",
            "null",
            "",
            "7",
            "{'a':1}",
            '{"a":[1,',
            None,
        ):
            add_page(table, payload)
        add_page(table, "{}", status=204)

    add_page(
        "market_pages",
        {"markets": [{"ticker": "ODD-1"}, {}, {"ticker": None}, {"ticker": "ODD-1"}]},
    )
    add_page(
        "market_pages",
        {"markets": [{"ticker": ticker} for ticker in EDGE_CASE_TICKERS]},
    )
    add_page("market_pages", {"markets": [{"ticker": "ODD-1"}]}, series_ticker="ALSO")
    add_page(
        "market_pages", {"markets": [{"ticker": "EMPTY-1"}]}, series_ticker="EMPTY"
    )

    period_ends = itertools.count(int(utc("2026-01-01").timestamp()), 86_400)
    candles = [
        {"end_period_ts": next(period_ends), "price": {"mean_dollars": text}}
        for text in EDGE_CASE_NUMERIC_STRINGS
    ]
    candles += [
        {"end_period_ts": next(period_ends), "price": {}, "volume": text}
        for text in (*EDGE_CASE_NUMERIC_STRINGS, 3, 2.5e-7)
    ]
    candles += [
        {"price": {}},
        {"price": None, "volume": "junk"},
        {},
        {**candles[0], "price": {"open_dollars": 0}},
    ]
    markets = [
        {"market_ticker": "ODD-1", "candlesticks": candles},
        {"candlesticks": candles},
        {},
    ]
    add_page(
        "candle_pages",
        {"markets": [*markets, {"market_ticker": "NODASH", "candlesticks": candles}]},
    )
    add_page("ticker_pages", {"candlesticks": candles})
    add_page("ticker_pages", {"candlesticks": None}, ticker="EMPTY-1")

    timestamps = [
        "2026-01-01T00:00:00Z",
        "2026-01-02T05:29:59.999999+05:30",
        "2026-02-30T00:00:00Z",
        None,
    ]
    timestamps += [
        "2026-01-01T24:00:00Z",
        "2026-01-01 00:00:00Z",
        "2026-01-01T00:00:00",
        "2026-01-01T00:00:00.1234567Z",
    ]
    trade = {
        "created_time": timestamps[0],
        "taker_side": "yes",
        "count_fp": 2,
        "yes_price_dollars": "0.25",
    }
    trades = [
        {**trade, "trade_id": 2**62 + index, "created_time": ts}
        for index, ts in enumerate(timestamps)
    ]
    trades += [
        {**trade, "trade_id": -5, "count_fp": text}
        for text in EDGE_CASE_NUMERIC_STRINGS
        if text != "-0"
    ]
    add_page("trade_pages", {"trades": [*trades, trade, {**trade, "trade_id": 1}]})
    # Pagination edge cases: shared pages, repeated cursors, a next page fetched only earlier, and an empty last page.
    cursor_pairs = [
        ("late", ""),
        (None, "a"),
        ("", "a"),
        *[("a", "a")] * 9,
        ("a", "late"),
        (None, "b"),
    ]
    for request_cursor, next_cursor in cursor_pairs:
        add_page(
            "trade_pages",
            {"trades": [trade], "cursor": next_cursor},
            request_cursor=request_cursor,
        )
    add_page("trade_pages", {"trades": [], "cursor": "a"}, request_cursor="b")


def _add_serving_rows(extra_rows: RowsByTable, rng: random.Random) -> None:
    def make_stump(
        tree_no: int, feature: str, threshold: float, missing_left: bool
    ) -> list[dict]:
        split = {
            "feature": feature,
            "threshold": threshold,
            "missing_left": missing_left,
        }
        return [
            {"tree_no": tree_no, "node_no": 70, "leaf_value": rng.uniform(-1, 1)},
            {"tree_no": tree_no, "node_no": 0, "left_no": 70, "right_no": -3, **split},
            {"tree_no": tree_no, "node_no": -3, "leaf_value": rng.uniform(-1, 1)},
        ]

    single_leaf_tree = [{"tree_no": 5, "node_no": 0, "leaf_value": 0.25}]
    stumps = [
        *make_stump(-1, "ret_1", 0.5, True),
        *make_stump(9, "dist_50", 0.015, False),
        *single_leaf_tree,
    ]
    for nodes in (stumps, single_leaf_tree):
        model = {
            "model_name": "model_CSV",
            "base_score": 0.125,
            "nodes": nodes,
            "created_at": utc("2026-01-10"),
        }
        extra_rows["model_versions"].append(
            {**model, "version_no": len(extra_rows["model_versions"]) + 1}
        )

    noon = utc("2026-02-10T12:00")
    alias_changes = [("CSV", 2, -9), ("CSV", None, 0), ("CSV", 1, 0), ("Ä/ö", 1, 3)]
    alias_changes += [("", 1, -9), ("", 404, 5), ("FLAT", 2, 0)]
    for series, model_id, day_offset in alias_changes:
        change = {
            "model_name": f"model_{series}",
            "model_id": model_id,
            "set_at": noon + timedelta(days=day_offset),
        }
        extra_rows["model_aliases"].append({**change, "alias_name": "production"})
    for model_name, day_offset, text in itertools.product(
        ("model_CSV", "model_", None), (-20, 0, 9), EDGE_CASE_NUMERIC_STRINGS
    ):
        request = {
            "model_name": model_name,
            "requested_at": noon + timedelta(days=day_offset),
        }
        extra_rows["observations"].append(
            {**request, **dict.fromkeys(feature_names(), text)}
        )


def _add_run_log_rows(extra_rows: RowsByTable) -> None:
    defaults = {
        "window_days": 365,
        "n_lags": 2,
        "n_trials": 1,
        "val_ratio": 0.3,
        "min_train": 0,
        "refit_freq": 49,
    }
    for overrides in (
        {},
        {
            "series_ticker": "Ä/ö",
            "n_lags": 25,
            "window_days": 70,
            "as_of": utc("2026-02-20T12:00"),
        },
        {"series_ticker": "FLAT", "window_days": 2**31 - 1, "val_ratio": 0.9999},
        {"n_lags": 2**31 - 1},
        {"min_train": 2**31 - 1},
        {"min_train": 75},
        {"window_days": -(2**31)},
        {"refit_freq": 0},
        {"val_ratio": 1.0},
        {"ticker": "NODASH", "n_lags": 30},
        {"ticker": "NODASH", "window_days": 22},
        {"ticker": "NODASH", "n_lags": 0},
    ):
        extra_rows["run_requests"].append(
            {"series_ticker": "CSV", "as_of": NOW, **defaults, **overrides}
        )

    entries = [
        (1, None, "param", "n_lags", None),
        (1, None, "metric", "window_days", "1"),
        (90, 0, "metric", "val_mse", "0.1"),
        (90, 0, "metric", "val_mse", "inf"),
        (90, 2, "metric", "val_mse", " 2e-1 "),
        (90, 1, "metric", "val_mse", "0.2"),
        (90, 1, "param", "n_estimators", "50"),
        (90, 1, "param", "max_depth", "99"),
        (90, 1, "param", "subsample", "most"),
        (90, 1, "param", "max", "a;b=c"),
        (90, 1, "param", "Z", None),
        (89, 0, "metric", "val_mse", "3"),
        (89, None, "metric", "total_pnl", "0"),
    ]
    for entry in entries:
        record = dict(
            zip(("run_id", "trial_no", "entry_kind", "entry_name", "entry_text"), entry)
        )
        extra_rows["run_log"].append(
            {**record, "series_ticker": "CSV", "logged_at": NOW}
        )
