"""Models that are fitted once on the stored history, per series or across all series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.columns import get_feature_names
from panelcast.functions import measures
from panelcast.models import linear
from panelcast.models.boosting import fit_boosted
from panelcast.models.ensembles import predict, compute_staged_errors
from panelcast.models.median_regression import fit_median_regression
from panelcast.models.settings import DEFAULT_SETTINGS, Settings, settings_column
from panelcast.operators.features import feature_vector, row_hash
from panelcast.operators.ordering import describe_by_group
from panelcast.operators.skew import join_lookup
from panelcast.operators.splits import build_calendar, mark_training_rows
from panelcast.operators.timeline import POOL_DAYS, SERIES_DAYS, Timeline
from panelcast.plans.features import build_training_rows
from panelcast.session import materialize

MEDIAN_REGRESSION_FEATURES = ("ret_1", "ret_mean_5", "dist_50", "vol_imbalance")

# Validation errors within this tolerance are treated as tied.
ERROR_TIE_TOLERANCE = 1e-12


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Grid-search penalties on each series' chronological split and flag the best; ties go to the first trial."""
    split_df = _split_train_validation(spark, data_dir, SERIES_DAYS)
    models = linear.fit_ridge_path(
        split_df.filter("is_train"), ["series_ticker"], penalties
    )
    val_df = split_df.filter("NOT is_train").withColumnRenamed("target", "y_true")
    trials = (
        join_lookup(val_df, models, ["series_ticker"])
        .select("*", linear.linear_prediction(len(get_feature_names())))
        .groupBy("series_ticker", "trial_no", "penalty", "n_train")
        .agg(
            F.count("*").alias("n_val"),
            measures.mse().alias("val_mse"),
            measures.mae().alias("val_mae"),
        )
    )
    window = Window.partitionBy("series_ticker")
    flagged_df = trials.withColumn(
        "is_tied",
        F.col("val_mse") - F.min("val_mse").over(window) <= ERROR_TIE_TOLERANCE,
    )
    is_best = F.col("trial_no") == F.min(
        F.when(F.col("is_tied"), F.col("trial_no"))
    ).over(window)
    return flagged_df.select(*trials.columns, is_best.alias("is_best"))


def elastic_net_fit(
    spark: SparkSession,
    data_dir: str,
    l1_penalty: float = 0.0005,
    l2_penalty: float = 0.05,
) -> DataFrame:
    """Fit one sparse linear model across all series; uninformative features get a zero coefficient."""
    features_df = _build_feature_vectors(spark, data_dir)
    return linear.fit_elastic_net(
        features_df, ["pool"], get_feature_names(), l1_penalty, l2_penalty
    ).drop("pool")


def median_regression_fit(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MEDIAN_REGRESSION_FEATURES,
) -> DataFrame:
    """Fit a median regression per series, so that outlier returns on low-priced contracts don't dominate.

    ``baseline_mae`` is the error of always predicting the series' median return.
    """
    keys = ["series_ticker"]
    train_df = materialize(
        build_training_rows(spark, data_dir).select(*keys, *features, "target")
    )
    terms = ["intercept", *(f"coef_{name}" for name in features)]
    models = fit_median_regression(train_df, keys, features).select(
        *keys,
        *(F.col("coefficients")[index].alias(term) for index, term in enumerate(terms)),
    )
    y_hat = F.expr(
        " + ".join(["intercept", *(f"coef_{name} * {name}" for name in features)])
    )
    return (
        join_lookup(
            train_df,
            models.join(describe_by_group(train_df, keys, ["target"], "column"), keys),
            keys,
        )
        .withColumns({"y_true": F.col("target"), "y_hat": y_hat})
        .groupBy(*keys, F.col("n_present").alias("n_rows"), *terms)
        .agg(
            measures.mae().alias("train_mae"),
            measures.mae("median_value").alias("baseline_mae"),
        )
    )


def pooled_boosted_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train one boosted model across all series and predict on a holdout of the most recent 20% of rows.

    Pooling covers series with too little data for their own model. ``y_base`` is the mean training target.
    """
    split_df, model = _fit_pooled(spark, data_dir, settings)
    predictions = predict(
        split_df.filter("NOT is_train"), model, ["pool"], ["row_hash"]
    )
    baseline_df = F.broadcast(model.select("pool", "base_score").limit(1))
    return predictions.join(baseline_df, "pool").selectExpr(
        "series_ticker",
        "ticker",
        "bar_date",
        "target AS y_true",
        "base_score AS y_base",
        "y_hat",
    )


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the pooled model's training and validation error after each tree, to tune the number of trees."""
    split_df, model = _fit_pooled(spark, data_dir, settings)
    model_per_split = model.withColumn("is_train", F.explode(F.lit([True, False])))
    errors = compute_staged_errors(
        split_df,
        model_per_split,
        ["pool", "is_train"],
        ["row_hash"],
        settings.n_estimators,
    )
    curve_df = errors.groupBy("pool", "n_trees").agg(
        F.expr("max(n_rows) FILTER (WHERE is_train) AS n_train"),
        F.expr("max(n_rows) FILTER (WHERE NOT is_train) AS n_val"),
        F.expr("max(mse) FILTER (WHERE is_train) AS train_mse"),
        F.expr("max(mse) FILTER (WHERE NOT is_train) AS val_mse"),
    )
    n_trees_window = POOL_DAYS.whole.orderBy("n_trees")
    return curve_df.select(
        "n_trees",
        "n_train",
        "n_val",
        F.first("train_mse").over(n_trees_window).alias("base_train_mse"),
        F.first("val_mse").over(n_trees_window).alias("base_val_mse"),
        "train_mse",
        "val_mse",
        (F.row_number().over(POOL_DAYS.whole.orderBy("val_mse", "n_trees")) == 1).alias(
            "is_best"
        ),
    )


def _build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = [F.lit(0).alias("pool"), "series_ticker", "ticker", "bar_date"]
    return build_training_rows(spark, data_dir).select(
        *keys, row_hash(), feature_vector(), "target"
    )


def _split_train_validation(
    spark: SparkSession, data_dir: str, timeline: Timeline
) -> DataFrame:
    features_df = materialize(_build_feature_vectors(spark, data_dir))
    return mark_training_rows(
        features_df, build_calendar(features_df, timeline), timeline
    )


def _fit_pooled(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    split_df = _split_train_validation(spark, data_dir, POOL_DAYS)
    train_df = split_df.filter("is_train")
    fit_specs = train_df.groupBy("pool").agg(
        F.count("*").alias("n_train"), settings_column(settings)
    )
    return split_df, fit_boosted(train_df, fit_specs, ["pool"], always_spread=True)
