"""Predictor implementations for walk-forward backtests."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelcast.columns import DEFAULT_LAGS, get_feature_names
from panelcast.models import linear
from panelcast.models.boosted_backtest import backtest_boosted
from panelcast.models.settings import DEFAULT_SETTINGS, Settings, settings_column
from panelcast.operators.backtest import select_rows_to_predict
from panelcast.operators.features import feature_vector, row_hash
from panelcast.operators.skew import task_limit
from panelcast.operators.timeline import Timeline
from panelcast.session import materialize, run_together, new_scratch_dir


@dataclass(frozen=True)
class RulePredictor:
    """Predictor that evaluates any column expression over the features, including a pandas UDF, without training."""

    expression: Column
    name: str = "rule"

    def inputs(self) -> list[Column]:
        return [self.expression.alias(self.name)]

    def predict(
        self, rows: DataFrame, schedule: DataFrame, timeline: Timeline
    ) -> DataFrame:
        return select_rows_to_predict(rows, schedule, timeline).withColumn(
            "y_hat", F.col(self.name)
        )


@dataclass(frozen=True)
class UnivariateOLS:
    """Ordinary least squares on a single feature. The slope is zero if the feature is constant."""

    feature: str

    def inputs(self) -> list[Column]:
        return [F.col(self.feature)]

    def fit(self, rows: DataFrame, timeline: Timeline) -> DataFrame:
        """Fit ``slope`` and ``intercept`` for each group and ``fit_date`` on all rows before that date."""
        sums = [
            F.sum(term).alias(name)
            for name, term in linear.build_ols_terms(F.col(self.feature)).items()
        ]
        models = linear.with_expanding_ols(
            rows.groupBy(*timeline.columns).agg(*sums), timeline
        )
        return models.select(
            *timeline.keys, F.col(timeline.time).alias("fit_date"), "slope", "intercept"
        )

    def predict(
        self, rows: DataFrame, schedule: DataFrame, timeline: Timeline
    ) -> DataFrame:
        scheduled_models = schedule.join(
            self.fit(rows, timeline), [*timeline.keys, "fit_date"]
        )
        y_hat = F.col("intercept") + F.col("slope") * F.col(self.feature)
        return select_rows_to_predict(rows, scheduled_models, timeline).withColumn(
            "y_hat", y_hat
        )


@dataclass(frozen=True)
class Ridge:
    """L2-regularized linear regression on all standardized features."""

    penalty: float = 0.1
    n_lags: int = DEFAULT_LAGS

    def inputs(self) -> list[Column]:
        return [feature_vector(self.n_lags)]

    def predict(
        self, rows: DataFrame, schedule: DataFrame, timeline: Timeline
    ) -> DataFrame:
        models = linear.fit_expanding_ridge(rows, timeline, self.penalty)
        scheduled_models = schedule.join(models, [*timeline.keys, "fit_date"])
        y_hat = linear.linear_prediction(len(get_feature_names(self.n_lags)))
        return select_rows_to_predict(rows, scheduled_models, timeline).select(
            "*", y_hat
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Boosted regression trees on all features, trained from scratch at every refit."""

    settings: Settings = DEFAULT_SETTINGS
    n_lags: int = DEFAULT_LAGS

    def inputs(self) -> list[Column]:
        return [feature_vector(self.n_lags)]

    def predict(
        self, rows: DataFrame, schedule: DataFrame, timeline: Timeline
    ) -> DataFrame:
        groups = schedule.select(*timeline.keys).distinct()
        candidates = groups.select(
            "*", F.lit("trees").alias("model"), settings_column(self.settings)
        )
        return backtest_boosted(
            rows.select("*", row_hash(timeline.time)), schedule, candidates, timeline
        ).results


@dataclass(frozen=True)
class SparkEstimator:
    """Adapter for any Spark ML regressor with the default ``features``, ``label`` and ``prediction`` columns.

    Each refit is a separate distributed fit. Fits run concurrently in batches of up to ``fits_at_once``, and each batch
    writes out its predictions, so schedules can be of any length. This suits large groups better than many small ones.
    Spark ML caches a copy of the training data for each running fit, so larger fits run in smaller batches.
    """

    estimator: Estimator
    n_lags: int = DEFAULT_LAGS
    fits_at_once: int = 16

    def inputs(self) -> list[Column]:
        return [feature_vector(self.n_lags)]

    def predict(
        self, rows: DataFrame, schedule: DataFrame, timeline: Timeline
    ) -> DataFrame:
        spark = rows.sparkSession
        scratch_dir = new_scratch_dir(rows.sparkSession)
        examples = rows.withColumns(
            {"features": array_to_vector("features"), "label": F.col("target")}
        )
        test_df = materialize(select_rows_to_predict(examples, schedule, timeline))
        empty_output = (
            test_df.drop("features", "label").withColumn("y_hat", F.lit(0.0)).limit(0)
        )

        def fit_predict(fit: Row) -> DataFrame:
            in_group = reduce(
                operator.and_, (F.col(key) == fit[key] for key in timeline.keys)
            )
            model = self.estimator.copy().fit(
                examples.where(in_group & (F.col(timeline.time) < fit.fit_date))
            )
            predictions = model.transform(
                test_df.where(in_group & (F.col("fit_date") == fit.fit_date))
            )
            return predictions.withColumnRenamed("prediction", "y_hat").select(
                *empty_output.columns
            )

        empty_output.write.parquet(scratch_dir)
        fits = (
            schedule.select(*timeline.keys, "fit_date", "n_train")
            .distinct()
            .orderBy("n_train")
            .toLocalIterator()
        )
        max_rows = (
            task_limit(spark)
            * spark.sparkContext.defaultParallelism
            // len(get_feature_names(self.n_lags))
        )
        for batch in _batch_fits(fits, self.fits_at_once, max_rows):
            forecasts = run_together(
                spark,
                *(partial(fit_predict, fit) for fit in batch),
                at_once=self.fits_at_once,
            )
            reduce(DataFrame.union, forecasts).write.mode("append").parquet(scratch_dir)
        return spark.read.schema(empty_output.schema).parquet(scratch_dir)


def _batch_fits(
    fits: Iterable[Row], max_fits: int, max_rows: int
) -> Iterator[list[Row]]:
    """Yield batches of up to ``max_fits`` fits and ``max_rows`` training rows. An oversized fit gets its own batch."""
    batch = []
    for fit in fits:
        if batch and (
            len(batch) == max_fits
            or sum(item.n_train for item in (*batch, fit)) > max_rows
        ):
            yield batch
            batch = []
        batch.append(fit)
    if batch:
        yield batch
