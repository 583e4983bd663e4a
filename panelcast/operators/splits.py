"""Chronological splits and walk-forward schedules.

Both are computed from a *calendar* with one row per group and date, which avoids sorting all rows of
a large series in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ordering import add_row_number
from panelcast.operators.skew import join_lookup
from panelcast.operators.timeline import Timeline
from panelcast.session import materialize_sized

DEFAULT_VAL_RATIO = 0.2
DEFAULT_MIN_TRAIN = 60

# Minimum number of rows required to fit a model.
MIN_FIT_ROWS = 20


def build_calendar(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return a zero-based ``date_no``, current and prior row counts, and group totals for each group and date."""
    counts = df.groupBy(*timeline.columns).agg(F.count("*").alias("n_on_date"))
    return counts.withColumns(
        {
            "date_no": F.row_number().over(timeline.ordered) - 1,
            "n_before": F.zeroifnull(F.sum("n_on_date").over(timeline.earlier)),
            "n_dates": F.count("*").over(timeline.whole),
            "n_rows": F.sum("n_on_date").over(timeline.whole),
        }
    )


def training_size(total_col: str, val_ratio: float | Column) -> Column:
    """Return the training set size, ``floor(total_col * (1 - val_ratio))``, computed in double precision."""
    return F.floor(F.col(total_col) * (1.0 - F.lit(val_ratio)))


def validation_start_date(val_ratio: float | Column = DEFAULT_VAL_RATIO) -> Column:
    """Return a calendar aggregate for the date on which the last ``val_ratio`` of a group's dates begins."""
    is_split_date = F.col("date_no") == training_size("n_dates", val_ratio)
    return F.max(F.when(is_split_date, F.col("bar_date"))).alias("val_split_date")


def mark_training_rows(
    df: DataFrame,
    calendar: DataFrame,
    timeline: Timeline,
    val_ratio: float | Column = DEFAULT_VAL_RATIO,
) -> DataFrame:
    """Add ``is_train``, true for the first ``1 - val_ratio`` of each group's rows, ordered by time and ticker.

    Only the tickers on the split date need to be ranked.
    """
    keys = list(timeline.keys)
    time_col = timeline.time
    split_dates = (
        calendar.withColumn(
            "cut", training_size("n_rows", val_ratio) - F.col("n_before")
        )
        .filter("cut BETWEEN 1 AND n_on_date")
        .select(*timeline.columns, "cut")
    )
    split_date_rows = join_lookup(
        df.select(*timeline.columns, "ticker"), split_dates, timeline.columns
    )
    last_train_rows = materialize_sized(
        add_row_number(split_date_rows, keys, ["ticker"], "place")
        .filter("place = cut")
        .select(*keys, F.struct(time_col, "ticker").alias("last_training_row"))
    )
    is_train = F.coalesce(
        F.struct(time_col, "ticker") <= F.col("last_training_row"), F.lit(False)
    )
    return join_lookup(df, last_train_rows, keys, "left").select(
        *df.columns, is_train.alias("is_train")
    )


def build_refit_schedule(
    calendar: DataFrame,
    timeline: Timeline,
    min_train: int | Column = DEFAULT_MIN_TRAIN,
    refit_freq: int | Column = 1,
) -> DataFrame:
    """Return one row per test date, with the ``fit_date`` of the model used to predict it.

    Testing starts after at least ``min_train`` dates and ``MIN_FIT_ROWS`` rows. A model is fitted on the
    first test date and on every ``refit_freq``-th date (``on_rhythm``), counted from ``min_train`` rather
    than from the first fit. Each model is trained on the ``n_train`` rows before its ``fit_date``.
    """
    date_offset = F.col("date_no") - F.lit(min_train)
    test_dates = calendar.filter(
        (date_offset >= 0) & (F.col("n_before") >= MIN_FIT_ROWS)
    )
    test_dates = test_dates.withColumn(
        "on_rhythm", F.try_mod(date_offset, F.lit(refit_freq)) == 0
    )
    test_dates = test_dates.withColumn(
        "is_refit", F.col("on_rhythm") | (F.row_number().over(timeline.ordered) == 1)
    )

    def get_last_fit_value(name: str) -> Column:
        return F.max(F.when(F.col("is_refit"), F.col(name))).over(timeline.so_far)

    return test_dates.select(
        *timeline.columns,
        "date_no",
        "on_rhythm",
        "is_refit",
        get_last_fit_value(timeline.time).alias("fit_date"),
        get_last_fit_value("n_before").alias("n_train"),
        F.col("n_on_date").alias("n_test"),
    )
