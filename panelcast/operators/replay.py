"""Reconstruct the point-in-time inputs of a daily job over a range of past run dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.times import (
    DAY,
    EPOCH,
    epoch_micros,
    in_window,
    to_micros,
    utc_day,
)
from panelcast.operators.panel import build_cells, merge_cells, cells_to_panel
from panelcast.operators.timeline import TICKER_DAYS


@dataclass(frozen=True)
class Replay:
    """Replay of daily runs from ``first`` to ``last`` inclusive, each scheduled at ``time_of_day``.

    Each row is visible to a contiguous range of runs, from ``first_run`` to ``last_run``. Trades are
    therefore pre-aggregated per range, and only the aggregates are exploded by ``run_date``.
    """

    first: date
    last: date
    time_of_day: time

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The first run date, {self.first}, lies after the last, {self.last}."
            )

    def run_dates(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``run_date``."""
        return spark.range(1).select(
            F.explode(F.sequence(F.lit(self.first), F.lit(self.last))).alias("run_date")
        )

    def panels(
        self, candles: DataFrame, trades: DataFrame, window_days: int
    ) -> DataFrame:
        """Build a daily panel per ``run_date`` from the rows in its lookback window that were received by run time."""
        in_any_window = in_window(
            datetime.combine(self.last, self.time_of_day),
            window_days + (self.last - self.first).days,
        )
        available_at = F.greatest("ts", "received_at")
        last_run = F.date_add(self._run_at_or_before(F.unix_micros("ts")), window_days)
        visible_inputs = (
            self._visible(df.filter(in_any_window), available_at, last_run)
            for df in (candles, trades)
        )
        cells = build_cells(
            *visible_inputs, TICKER_DAYS.within("first_run", "last_run")
        )
        return cells_to_panel(
            merge_cells(_explode_run_dates(cells), TICKER_DAYS.within("run_date"))
        )

    def alias_changes(self, changes: DataFrame) -> DataFrame:
        """Return the alias changes visible as of each ``run_date``."""
        return _explode_run_dates(
            self._visible(changes, F.col("set_at"), F.lit(self.last))
        )

    def _visible(
        self, df: DataFrame, available_at: Column, last_run: Column
    ) -> DataFrame:
        first_run = self._run_at_or_before(
            F.unix_micros(available_at) + (to_micros(DAY) - 1)
        )
        runs = {
            "first_run": F.greatest(first_run, F.lit(self.first)),
            "last_run": F.least(last_run, F.lit(self.last)),
        }
        return df.withColumns(runs).filter("first_run <= last_run")

    def _run_at_or_before(self, ts_micros: Column) -> Column:
        run_offset_micros = epoch_micros(
            datetime.combine(EPOCH.date(), self.time_of_day)
        )
        return utc_day(F.timestamp_micros(ts_micros - run_offset_micros))


def _explode_run_dates(df: DataFrame) -> DataFrame:
    return df.withColumn("run_date", F.explode(F.sequence("first_run", "last_run")))
