"""Expanding-window walk-forward backtesting for any predictor."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.performance import add_signal_and_pnl
from panelcast.operators.skew import join_lookup
from panelcast.operators.splits import (
    DEFAULT_MIN_TRAIN,
    build_calendar,
    build_refit_schedule,
)
from panelcast.operators.timeline import SERIES_DAYS, Timeline
from panelcast.session import materialize


class Predictor(Protocol):
    """Interface that a rule or model must implement to be backtested; see ``panelcast.models.predictors``."""

    def inputs(self) -> list[Column]:
        """Return the required feature matrix columns. No other features are computed."""

    def predict(
        self, df: DataFrame, schedule: DataFrame, timeline: Timeline
    ) -> DataFrame:
        """Return the rows on scheduled dates with ``y_hat``, training only on rows before their ``fit_date``."""


def select_rows_to_predict(
    df: DataFrame, schedule: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the rows on scheduled dates, joined with the schedule columns."""
    return join_lookup(df, schedule, timeline.columns)


@dataclass(frozen=True)
class Backtest:
    """Backtest over a feature matrix that is materialized once and reused across predictors and schedules."""

    rows: DataFrame
    timeline: Timeline

    @classmethod
    def prepare(
        cls,
        feature_matrix: DataFrame,
        *predictors: Predictor,
        timeline: Timeline = SERIES_DAYS,
    ) -> Backtest:
        """Materialize the keys, the target and the input columns of the given predictors."""
        input_cols = {
            str(column): column
            for predictor in predictors
            for column in predictor.inputs()
        }
        base_cols = dict.fromkeys(
            [*timeline.keys, "series_ticker", "ticker", timeline.time, "target"]
        )
        return cls(
            materialize(feature_matrix.select(*base_cols, *input_cols.values())),
            timeline,
        )

    def calendar(self) -> DataFrame:
        """Return the row counts per group and date."""
        return build_calendar(self.rows, self.timeline)

    def schedule(
        self, min_train: int = DEFAULT_MIN_TRAIN, refit_freq: int = 1
    ) -> DataFrame:
        """Build a schedule that tests each date after the first ``min_train`` and refits every ``refit_freq`` dates."""
        if min_train < 0 or refit_freq < 1:
            raise ValueError("min_train must be at least 0, and refit_freq at least 1.")
        return build_refit_schedule(
            self.calendar(), self.timeline, min_train, refit_freq
        )

    def run(self, predictor: Predictor, schedule: DataFrame) -> DataFrame:
        """Predict every row on the scheduled dates and compute the PnL of trading on the prediction's sign."""
        predictions = predictor.predict(self.rows, schedule, self.timeline)
        return add_signal_and_pnl(predictions.withColumnRenamed("target", "y_true"))


def compute_error_and_pnl(results: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``mae``, ``sign_accuracy`` and ``total_pnl`` per group in a single pass."""
    daily_stats = results.groupBy(*timeline.columns).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(pow(y_hat - y_true, 2)) AS squared"),
        F.expr("sum(abs(y_hat - y_true)) AS absolute"),
        F.expr("count_if(y_true != 0) AS n_moved"),
        F.expr("count_if(pnl > 0) AS n_hits"),
        F.expr("avg(pnl) AS daily_pnl"),
    )
    return daily_stats.groupBy(*timeline.keys).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(squared) / sum(n_rows) AS mse"),
        F.expr("sum(absolute) / sum(n_rows) AS mae"),
        F.expr(
            "IF(sum(n_moved) > 1, sum(n_hits) / sum(n_moved), NULL) AS sign_accuracy"
        ),
        F.expr("sum(daily_pnl) AS total_pnl"),
    )
