"""Data profiling jobs for sizing a run and understanding model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import feature_names
from panelcast.functions.names import extract_series
from panelcast.functions.times import utc_day
from panelcast.operators.features import (
    DEFAULT_MIN_OBS,
    RANGE_ROWS,
    is_complete,
    is_liquid,
    with_streaks,
)
from panelcast.operators.observations import compute_feature_drift
from panelcast.operators.ordering import describe_by_group
from panelcast.operators.trades import SIDES
from panelcast.plans.features import ticker_feature_matrix, build_training_rows
from panelcast.plans.panels import daily_panel, trade_notional
from panelcast.session import materialize
from panelcast.sources.catalog import read_table

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# The rank error of an approximate quantile is at most row count / accuracy.
FEATURE_QUANTILE_ACCURACY = 4000
NOTIONAL_QUANTILE_ACCURACY = 1000

FEATURE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
NOTIONAL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def dataset_summary(
    spark: SparkSession, data_dir: str, min_obs: int = DEFAULT_MIN_OBS
) -> DataFrame:
    """Count each series' rows, tickers and dates, before and after feature engineering."""
    flags = {
        "is_complete": is_complete(),
        "is_liquid": is_liquid(is_complete(), min_obs),
    }
    flagged_df = with_streaks(daily_panel(spark, data_dir)).withColumns(flags)
    # Count each ticker on its first row to avoid a separate aggregation by ticker.
    daily_counts = flagged_df.groupBy("series_ticker", "bar_date").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(row_no = 1) AS n_tickers"),
        F.expr("count_if(is_liquid AND is_complete) AS n_feature_rows"),
        F.expr("count_if(is_liquid AND row_no = 1) AS n_kept_tickers"),
    )
    return daily_counts.groupBy("series_ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_tickers").alias("n_tickers"),
        F.count("*").alias("n_dates"),
        F.min("bar_date").alias("dataset_start"),
        F.max("bar_date").alias("dataset_end"),
        F.sum("n_feature_rows").alias("n_feature_rows"),
        F.sum("n_kept_tickers").alias("n_kept_tickers"),
        F.count_if(F.col("n_feature_rows") > 0).alias("n_feature_dates"),
    )


def liquid_ticker_screen(
    spark: SparkSession, data_dir: str, min_obs: int = DEFAULT_MIN_OBS
) -> DataFrame:
    """Flag tickers with enough complete rows for training, and count excluded rows by reason."""
    classes = ("n_warm_up", "n_price_gap", "n_volume_gap", "n_complete")
    row_class = (
        F.when(F.col("row_no") <= RANGE_ROWS, "n_warm_up")
        .when(F.col("price_streak") < RANGE_ROWS, "n_price_gap")
        .when(~is_complete(), "n_volume_gap")
        .otherwise("n_complete")
    )
    return (
        with_streaks(daily_panel(spark, data_dir))
        .withColumn("row_class", row_class)
        .groupBy("series_ticker", "ticker")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.col("row_class") == name).alias(name) for name in classes),
        )
        .withColumn("is_kept", F.col("n_complete") >= max(min_obs, 1))
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per series and feature, including an exact median suitable for imputation."""
    feature_cols = feature_names()
    features_df = ticker_feature_matrix(spark, data_dir).select(
        extract_series().alias("series_ticker"), *feature_cols
    )
    return describe_by_group(
        materialize(features_df), ["series_ticker"], feature_cols, "feature"
    )


def serving_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare serving inputs with the training data, reporting missing, unparseable and out-of-range values."""
    return compute_feature_drift(
        read_table(spark, data_dir, "observations"),
        build_training_rows(spark, data_dir),
    )


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of trades, tickers and ticker-days, per month and overall (period 'all').

    The trades are read once; the overall estimates come from the union of the monthly sketches.
    """
    distinct_keys = {
        "approx_trades": F.col("trade_id"),
        "approx_tickers": F.xxhash64("ticker"),
        "approx_ticker_days": F.xxhash64("ticker", "bar_date"),
    }
    sketches = [
        F.hll_sketch_agg(key, HLL_PRECISION).alias(name)
        for name, key in distinct_keys.items()
    ]
    monthly_df = materialize(
        read_table(spark, data_dir, "trades")
        .withColumn("bar_date", utc_day("ts"))
        .groupBy(F.trunc("bar_date", "month").alias("period"))
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    totals = [F.zeroifnull(F.sum("n_rows")), *map(F.hll_union_agg, distinct_keys)]
    periods = monthly_df.withColumn("period", F.date_format("period", "yyyy-MM")).union(
        monthly_df.agg(F.lit("all"), *totals)
    )
    return periods.withColumns(
        {name: F.hll_sketch_estimate(name) for name in distinct_keys}
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every feature over the whole training set."""
    probabilities = [percentile / 100 for percentile in FEATURE_PERCENTILES]
    estimates = F.percentile_approx("value", probabilities, FEATURE_QUANTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(list(FEATURE_PERCENTILES)), "estimates")
    return (
        build_training_rows(spark, data_dir)
        .unpivot([], feature_names(), "feature", "value")
        .groupBy("feature")
        .agg(F.count("*").alias("n_rows"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("pct", "estimate"))
        .select("feature", "pct", "n_rows", "estimate")
    )


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade notional quantiles per series and side, as a measure of liquidity."""
    estimates = F.percentile_approx(
        "notional", list(NOTIONAL_QUANTILES.values()), NOTIONAL_QUANTILE_ACCURACY
    )
    return (
        trade_notional(spark, data_dir)
        .filter(F.col("taker_side").isin(*SIDES) & F.isnotnull("notional"))
        .groupBy(extract_series().alias("series_ticker"), "taker_side")
        .agg(
            F.count("*").alias("n_trades"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(NOTIONAL_QUANTILES)
            ),
            F.max("notional").alias("max_notional"),
        )
    )
