"""Aggregate expressions for evaluation metrics on predictions (``y_true``, ``y_hat``) and daily PnL."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numbers import EPSILON

TRADING_DAYS = 252

# A sum of squares below this threshold is treated as zero.
MIN_STDDEV = 1e-15

# Decimal places for each metric in published reports.
REPORT_DECIMALS = {
    "total_pnl": 4,
    "mean_daily_pnl": 6,
    "sharpe_ratio": 3,
    "max_drawdown": 4,
    "win_rate": 3,
    "global_r2_test": 4,
    "global_acc_test": 3,
    "mean_r2_train": 4,
    "mean_acc_train": 3,
    "baseline_total_pnl": 4,
    "best_val_mse": 6,
    "best_val_mae": 6,
}


def mse(prediction: str = "y_hat") -> Column:
    """Return the mean squared error."""
    error = F.col(prediction) - F.col("y_true")
    return F.avg(error * error)


def mae(prediction: str = "y_hat") -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col(prediction) - F.col("y_true")))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy a condition."""
    return F.avg(condition.cast("double"))


def _when_target_nonzero(value: Column) -> Column:
    return F.when(F.col("y_true") != 0, value)


def n_moved() -> Column:
    """Count rows with a nonzero target (a price change). R-squared and sign accuracy use only these rows."""
    return F.count_if(F.col("y_true") != 0)


def sign_accuracy() -> Column:
    """Return the directional accuracy over nonzero targets, or null if there are fewer than two."""
    return F.when(
        n_moved() > 1,
        fraction_where(_when_target_nonzero(F.signum("y_true") == F.signum("y_hat"))),
    )


def r_squared_from_sums(
    n_rows: Column, ss_residual: Column, ss_total: Column
) -> Column:
    """Compute R-squared from sums of squares. A constant target scores 1 if predicted exactly, otherwise 0."""
    score = F.when(ss_total >= MIN_STDDEV, 1 - F.try_divide(ss_residual, ss_total))
    return F.when(
        n_rows > 1, score.otherwise((ss_residual < MIN_STDDEV).cast("double"))
    )


def r_squared() -> Column:
    """Return R-squared over nonzero targets. Unlike ``regr_r2``, it may be negative."""
    error = F.col("y_hat") - F.col("y_true")
    ss_total = F.var_pop(_when_target_nonzero(F.col("y_true"))) * n_moved()
    return r_squared_from_sums(
        n_moved(), F.sum(_when_target_nonzero(error * error)), ss_total
    )


def sharpe_ratio(daily_pnl: str = "daily_pnl") -> Column:
    """Return the annualised Sharpe ratio, or null for a single day."""
    return (
        F.avg(daily_pnl)
        / (F.stddev_samp(daily_pnl) + EPSILON)
        * math.sqrt(TRADING_DAYS)
    )


def as_published(name: str) -> Column:
    """Round a metric column to its precision in ``REPORT_DECIMALS``. Other columns are returned unchanged."""
    return (
        F.bround(name, REPORT_DECIMALS[name]).alias(name)
        if name in REPORT_DECIMALS
        else F.col(name)
    )
