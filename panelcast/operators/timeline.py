"""Partition keys, time columns and window specs for time series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Timeline:
    """The partition ``keys`` and ``time`` column of a time series.

    The windows assume that rows are unique on ``columns``. Partition size is then bounded by the length
    of the calendar, regardless of the number of underlying trades or tickers.
    """

    keys: tuple[str, ...]
    time: str = "bar_date"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.time]

    def within(self, *outer_keys: str) -> Timeline:
        """Return a timeline that is also partitioned by ``outer_keys``, such as a run ID."""
        return Timeline((*outer_keys, *self.keys), self.time)

    @property
    def whole(self) -> WindowSpec:
        """Unordered window over the entire partition."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """Window ordered by time, for ranking and offset functions."""
        return self.whole.orderBy(self.time)

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window that includes the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """Expanding window that excludes the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    def over(self, n_preceding: int | str | None = None) -> str:
        """Return the SQL ``OVER`` clause, optionally framed to the ``n_preceding`` rows before the current row."""
        frame = (
            f" ROWS BETWEEN {n_preceding} PRECEDING AND 1 PRECEDING"
            if n_preceding
            else ""
        )
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.time}{frame})"


TICKER_DAYS = Timeline(("ticker",))
TICKER_TIMES = Timeline(("ticker",), "ts")
SERIES_DAYS = Timeline(("series_ticker",))
RUN_DAYS = Timeline(("run_id",))
RUN_TIMES = Timeline(("run_id",), "ts")

# Pools all series under a constant partition key.
POOL_DAYS = Timeline(("pool",))
