"""Build the panel: one row per ticker and time, with the latest candle and the volume per side.

Candles and trades are aggregated together into *cells*, one per ticker and time. This left-joins
candles to volumes in a single shuffle with partial aggregation. Cells can be merged with other cells,
which lets refreshes, backfills and streams reuse earlier results. A cell with trades but no candle yet
has a null ``candle_id`` and is excluded from the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    CANDLE_VALUE_COLUMNS,
    SIDE_VOLUME_COLUMNS,
    build_schema_ddl,
)
from panelcast.functions.names import extract_series
from panelcast.functions.times import DAY, floor_time, utc_day
from panelcast.operators.skew import get_latest_by_key
from panelcast.operators.timeline import TICKER_DAYS, TICKER_TIMES, Timeline
from panelcast.operators.trades import side_notionals

CENTS_PER_DOLLAR = 100
PANEL_VALUES = (*CANDLE_VALUE_COLUMNS, "price", *SIDE_VOLUME_COLUMNS)
CELL_SCHEMA = f"ticker STRING, bar_date DATE, candle_id BIGINT, {build_schema_ddl(CANDLE_VALUE_COLUMNS)}, vol_yes DOUBLE, vol_no DOUBLE"


def price_in_cents() -> Column:
    """Return the candle's mean price in cents."""
    return F.col("mean_dollars") * CENTS_PER_DOLLAR


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Return the latest candle version per ticker and UTC day."""
    dated_candles = candles.withColumn("bar_date", utc_day("ts"))
    return get_latest_by_key(
        dated_candles, TICKER_DAYS.columns, "candle_id", ["ts", *CANDLE_VALUE_COLUMNS]
    )


def forward_fill(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value."""
    running_window = timeline.so_far
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(running_window) for name in columns}
    )


def build_cells(
    candles: DataFrame, trades: DataFrame | None, timeline: Timeline = TICKER_DAYS
) -> DataFrame:
    """Aggregate candles and trades into cells. Trade timestamps are truncated to the start of their UTC day."""
    records = candles.withColumns({"vol_yes": F.lit(0.0), "vol_no": F.lit(0.0)})
    if trades is not None:
        volumes = trades.withColumns({"ts": floor_time("ts", DAY), **side_notionals()})
        volumes = volumes.select(*timeline.keys, "ts", "vol_yes", "vol_no")
        records = records.unionByName(volumes, allowMissingColumns=True)
    return merge_cells(records.withColumn("bar_date", utc_day("ts")), timeline)


def merge_cells(
    cells: DataFrame, timeline: Timeline = TICKER_DAYS, *extra_aggs: Column
) -> DataFrame:
    """Merge cells by ticker and time, keeping the latest candle and summing the volumes."""
    return cells.groupBy(*timeline.columns).agg(
        F.expr("max(candle_id) AS candle_id"),
        *(
            F.expr(f"max_by({name}, candle_id) AS {name}")
            for name in CANDLE_VALUE_COLUMNS
        ),
        F.expr("sum(vol_yes) AS vol_yes"),
        F.expr("sum(vol_no) AS vol_no"),
        *extra_aggs,
    )


def cells_to_panel(cells: DataFrame) -> DataFrame:
    """Drop cells without a candle, fill nulls with 0 and add the derived columns."""
    filled = cells.filter("candle_id IS NOT NULL").fillna(
        0.0, [*CANDLE_VALUE_COLUMNS, "vol_yes", "vol_no"]
    )
    return filled.withColumns(
        {
            "series_ticker": extract_series(),
            "price": price_in_cents(),
            "vol_total": F.expr("vol_yes + vol_no"),
        }
    )


def build_daily_panel(
    candles: DataFrame, trades: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the panel by UTC day, separately for each ``scope`` group. Side volumes are 0 if there are no trades."""
    panel = cells_to_panel(build_cells(candles, trades, TICKER_DAYS.within(*scope)))
    return panel.select(*scope, "series_ticker", "ticker", "bar_date", *PANEL_VALUES)


def build_exact_time_panel(
    candles: DataFrame, trades: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Build a forward-filled panel by candle timestamp. Only candles ending at midnight UTC get trade volumes."""
    timeline = TICKER_TIMES.within(*scope)
    cells = build_cells(candles, trades, timeline).filter("candle_id IS NOT NULL")
    return cells_to_panel(forward_fill(cells, timeline, CANDLE_VALUE_COLUMNS)).select(
        *timeline.columns, *PANEL_VALUES
    )
