"""Prediction-weighted portfolios. A *book* is a group's positions on one date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.measures import fraction_where
from panelcast.functions.numbers import EPSILON
from panelcast.operators.skew import join_lookup
from panelcast.operators.timeline import Timeline


def add_weights(predictions: DataFrame, book_keys: Sequence[str]) -> DataFrame:
    """Add ``weight`` and ``weighted_pnl``. Absolute weights sum to at most 1 per book.

    The sum is aggregated and joined back because a window would shuffle an entire book to one task.
    """
    return _normalize_weights(
        predictions, _compute_l1_norms(predictions, book_keys), book_keys
    )


def portfolio_metrics() -> list[Column]:
    """Return the aggregate expressions that summarize a book of weighted positions."""
    return [
        F.count("*").alias("n_tickers"),
        F.count_if(F.col("weight") > 0).alias("n_long"),
        F.count_if(F.col("weight") < 0).alias("n_short"),
        fraction_where(F.col("weighted_pnl") > 0).alias("win_rate"),
        F.sum("weighted_pnl").alias("book_pnl"),
        F.sum("weight").alias("net_exposure"),
        F.sum(F.abs("weight")).alias("gross_exposure"),
    ]


def build_portfolio_history(predictions: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute metrics for each book, including ``cum_pnl`` and ``turnover`` relative to the previous book."""
    book_keys = timeline.columns
    time_col = timeline.time
    l1_norms = _compute_l1_norms(predictions, book_keys).withColumn(
        "book_no", F.row_number().over(timeline.ordered)
    )
    ticker_window = Timeline((*timeline.keys, "ticker"), time_col).ordered
    in_prev_book = F.lag("book_no").over(ticker_window) == F.col("book_no") - 1
    in_next_book = F.lead("book_no").over(ticker_window) == F.col("book_no") + 1
    positions = _normalize_weights(predictions, l1_norms, book_keys).withColumns(
        {
            "traded": F.abs(
                F.col("weight")
                - F.when(in_prev_book, F.lag("weight").over(ticker_window)).otherwise(
                    0.0
                )
            ),
            "closed_next": F.when(in_next_book, 0.0).otherwise(F.abs("weight")),
        }
    )
    history = positions.groupBy(*book_keys).agg(
        *portfolio_metrics(),
        F.sum("traded").alias("traded"),
        F.sum("closed_next").alias("closed_next"),
    )
    window_exprs = {
        "cum_pnl": F.sum("book_pnl").over(timeline.so_far),
        "turnover": F.col("traded")
        + F.lag("closed_next", 1, 0.0).over(timeline.ordered),
    }
    return history.withColumns(window_exprs).drop("traded", "closed_next")


def _compute_l1_norms(predictions: DataFrame, book_keys: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*book_keys).agg(F.sum(F.abs("y_hat")).alias("book_size"))


def _normalize_weights(
    predictions: DataFrame, l1_norms: DataFrame, book_keys: Sequence[str]
) -> DataFrame:
    weight = F.col("y_hat") / (F.col("book_size") + EPSILON)
    weight_cols = {"weight": weight, "weighted_pnl": weight * F.col("y_true")}
    return (
        join_lookup(predictions, l1_norms, book_keys)
        .withColumns(weight_cols)
        .drop("book_size")
    )
