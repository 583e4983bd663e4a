"""Batch inference with registered models, for observations and the latest trading session."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DEFAULT_LAGS
from panelcast.functions.names import to_model_name
from panelcast.models.ensembles import predict
from panelcast.operators.features import build_feature_matrix, feature_vector
from panelcast.operators.ordering import highest
from panelcast.operators.portfolio import add_weights
from panelcast.operators.skew import join_lookup
from panelcast.operators.splits import build_calendar
from panelcast.operators.timeline import SERIES_DAYS, TICKER_DAYS
from panelcast.session import materialize, materialize_sized


class ServingResult(NamedTuple):
    """Weighted ``positions`` and the ``sessions`` of all series that have one, including series without a model."""

    positions: DataFrame
    sessions: DataFrame


def score(df: DataFrame, versions: DataFrame, shard_by: Sequence[str]) -> DataFrame:
    """Replace ``features`` with the prediction ``y_hat`` from each row's ``model_id``, or null if it has none."""
    matched_df = df.filter("model_id IS NOT NULL")
    models = versions.join(matched_df.select("model_id").distinct(), "model_id", "semi")
    unmatched_df = df.filter("model_id IS NULL").drop("features")
    return predict(matched_df, models, ["model_id"], shard_by).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def answer_observations(
    observations: DataFrame, models: DataFrame, join_key: str, versions: DataFrame
) -> DataFrame:
    """Left join parsed observations to ``models`` on ``join_key`` and add a ``prediction`` column."""
    joined_df = materialize(join_lookup(observations, models, [join_key], "left"))
    return score(joined_df, versions, ["observation_id"]).withColumnRenamed(
        "y_hat", "prediction"
    )


def build_model_inputs(
    panel: DataFrame, models: DataFrame, min_obs: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Build ``features`` and ``y_true`` for each series' complete rows, using the lags its models were trained on.

    ``models`` provides ``n_lags`` for each combination of ``scope`` and ``model_name``.
    """
    tickers = TICKER_DAYS.within(*scope)
    join_keys = [*scope, "model_name"]
    # Models with fewer lags than the default have the same complete rows and use a prefix of the same vector.
    lag_overrides = (
        models.filter(F.col("n_lags") > DEFAULT_LAGS)
        .groupBy(*join_keys)
        .agg(F.max("n_lags").alias("n_lags"))
    )
    max_lags = highest(lag_overrides, "n_lags", DEFAULT_LAGS)
    needed_lags = None
    if max_lags > DEFAULT_LAGS:
        panel = join_lookup(
            panel.withColumn("model_name", to_model_name()),
            lag_overrides,
            join_keys,
            "left",
        )
        needed_lags = F.coalesce("n_lags", F.lit(DEFAULT_LAGS))
    matrix = build_feature_matrix(
        panel, tickers, max_lags, min_obs, needed_lags=needed_lags
    )
    return matrix.select(
        "series_ticker",
        *tickers.columns,
        feature_vector(max_lags),
        F.col("target").alias("y_true"),
    )


def serve_last_session(
    panel: DataFrame, models: DataFrame, versions: DataFrame, scope: Sequence[str] = ()
) -> ServingResult:
    """Score each series' last completed session with its model and weight the tickers by prediction.

    This session is the series' second-latest date, because the return for the latest date is not yet known.
    ``models`` provides ``model_id`` and ``n_lags`` for each combination of ``scope`` and ``model_name``.
    """
    tickers = TICKER_DAYS.within(*scope)
    series = SERIES_DAYS.within(*scope)
    # The last two rows per ticker are enough to cover every row on a series' last two dates.
    recent_df = materialize(
        build_model_inputs(panel, models, 0, scope)
        .withColumn("is_recent", F.lead("bar_date", 2).over(tickers.ordered).isNull())
        .filter("is_recent")
        .drop("is_recent")
    )
    session_dates = build_calendar(recent_df, series).filter("date_no = n_dates - 2")
    keyed_df = session_dates.select(
        *series.columns, to_model_name().alias("model_name")
    )
    sessions = materialize_sized(
        keyed_df.join(models, [*scope, "model_name"], "left").select(
            *series.columns, "model_id"
        )
    )
    inputs_df = join_lookup(
        recent_df, sessions.filter("model_id IS NOT NULL"), series.columns
    )
    predictions = materialize(score(inputs_df, versions, tickers.keys))
    return ServingResult(add_weights(predictions, series.keys), sessions)
