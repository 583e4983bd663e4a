"""Parse submitted observations, whose features arrive as strings, and measure feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import feature_names, get_feature_names
from panelcast.functions.numbers import EPSILON, parse_number


def parse_observations(observations: DataFrame) -> DataFrame:
    """Return deduplicated observations with a parsed ``features`` vector and ``n_missing``.

    Omitted and unparseable features both count as missing. Supports streaming DataFrames.
    """
    features = F.transform(
        F.expr(f"array({', '.join(get_feature_names())})"), parse_number
    )
    return (
        observations.select(
            "observation_id", "model_name", "requested_at", features.alias("features")
        )
        .dropDuplicates(["observation_id"])
        .withColumn(
            "n_missing", F.expr("size(features) - size(array_compact(features))")
        )
    )


def compute_feature_drift(
    observations: DataFrame, training_matrix: DataFrame
) -> DataFrame:
    """Compare each feature's submitted values with its distribution in ``training_matrix``."""
    feature_cols = feature_names()
    training_stats = (
        training_matrix.unpivot([], feature_cols, "feature", "value")
        .groupBy("feature")
        .agg(
            F.avg("value").alias("train_mean"),
            F.stddev_samp("value").alias("train_std"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    all_features = observations.sparkSession.range(1).select(
        F.explode(F.lit(feature_cols)).alias("feature")
    )
    # Safe to broadcast: one row per feature, regardless of the training matrix size.
    baseline_stats = F.broadcast(all_features.join(training_stats, "feature", "left"))
    raw = (
        observations.select("observation_id", *feature_cols)
        .distinct()
        .unpivot([], feature_cols, "feature", "text")
    )
    # Add a placeholder row per feature so that it appears in the result even when nothing was submitted.
    feature_values = raw.withColumn("is_submitted", F.lit(True)).unionByName(
        all_features, allowMissingColumns=True
    )
    return (
        feature_values.withColumn("value", parse_number(F.col("text")))
        .join(baseline_stats, "feature")
        .groupBy("feature")
        .agg(
            F.expr("count_if(is_submitted AND text IS NULL) AS n_omitted"),
            F.expr("count(text) - count(value) AS n_unreadable"),
            F.expr("count(value) AS n_readable"),
            F.expr(
                f"count_if(lowest - value > {EPSILON} OR value - highest > {EPSILON}) AS n_out_of_range"
            ),
            F.expr("avg(value) AS served_mean"),
            F.expr("max(train_mean) AS train_mean"),
            F.expr("max(train_std) AS train_std"),
        )
        .withColumn(
            "mean_shift",
            F.expr(f"(served_mean - train_mean) / (train_std + {EPSILON})"),
        )
    )
