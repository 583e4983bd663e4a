"""Promote the models of finished training runs to production, and serve the promoted series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import MODEL_PREFIX, to_model_name, extract_series
from panelcast.functions.times import in_window, timestamp_lit
from panelcast.models.ensembles import predict
from panelcast.operators.aliases import PRODUCTION
from panelcast.operators.performance import RESULT_VALUES
from panelcast.operators.skew import join_lookup
from panelcast.operators.tracking import logged_runs
from panelcast.plans.maintenance import candle_upsert, trade_merge
from panelcast.plans.serving import (
    SERVING_TIME,
    SERVING_WINDOW_DAYS,
    publish_last_session,
)
from panelcast.session import materialize_sized, resolve_output_dir, run_together
from panelcast.sources.catalog import read_table
from panelcast.sources.ledger import browse_entries
from panelcast.sources.registry import Registry

DEFAULT_GO_LIVE = datetime.combine(date(2026, 3, 4), SERVING_TIME)


def promote_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
    alias_name: str = PRODUCTION,
) -> DataFrame:
    """Process promotion requests: register each run's model and point its series' alias to it.

    Requests rejected as 'unknown_run', 'not_finished' or 'no_model' have no effect. The rest are applied in
    timestamp order, and each run is registered only once. The result describes each promoted version as loaded
    from the registry: whether it ``is_live``, its size, and its prediction for an empty feature vector.
    The job is idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = Registry(spark, data_dir, output_dir)
    requests = (
        read_table(spark, data_dir, "promotion_requests").distinct()
        if requests is None
        else requests
    )
    runs = logged_runs(browse_entries(spark, data_dir, output_dir))
    run_models = read_table(spark, data_dir, "run_models", optional=True)
    status_expr = """CASE WHEN is_saved THEN 'promoted' WHEN is_finished IS NULL THEN 'unknown_run'
        WHEN NOT is_finished THEN 'not_finished' WHEN n_lags IS NULL THEN 'no_model' ELSE 'promoted' END AS status"""
    validated = materialize_sized(
        requests.join(
            runs.select("run_id", "is_finished", to_model_name().alias("model_name")),
            "run_id",
            "left",
        )
        .join(run_models.select("run_id", "n_lags"), "run_id", "left")
        .join(
            registry.saved.read().selectExpr("run_id", "true AS is_saved"),
            "run_id",
            "left",
        )
        .selectExpr(
            "request_id",
            "run_id",
            "requested_at",
            "model_name",
            "is_saved",
            status_expr,
        )
    )
    accepted = validated.filter("status = 'promoted'")
    unsaved = (
        accepted.filter("is_saved IS NULL").select("run_id", "model_name").distinct()
    )
    registry.save(run_models.join(unsaved, "run_id"))
    registry.register(
        accepted.groupBy("run_id").agg(
            F.min(F.struct("requested_at", "request_id")).alias("turn")
        )
    )
    registry.move_alias(
        accepted.select("request_id", "run_id", "requested_at"), alias_name
    )

    promoted = (
        registry.published()
        .join(accepted, "run_id", "semi")
        .select("model_name", "version_no")
    )
    versions = materialize_sized(
        registry.versions().join(promoted, ["model_name", "version_no"])
    )
    live_models = registry.resolve(alias_name).selectExpr(
        "model_name", "model_id AS live_id"
    )
    version_info = versions.join(live_models, "model_name", "left").selectExpr(
        "run_id",
        "model_name",
        "version_no",
        "model_id <=> live_id AS is_live",
        "n_lags",
        "size(array_distinct(nodes.tree_no)) AS n_trees",
        "CAST(array() AS ARRAY<DOUBLE>) AS features",
    )
    scored = predict(version_info, versions, ["run_id"], ["run_id"]).withColumnRenamed(
        "y_hat", "empty_prediction"
    )
    statuses = validated.select("request_id", "run_id", "status")
    return statuses.join(scored, "run_id", "left").select(
        *statuses.columns, *scored.columns[1:]
    )


def promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_id: int,
    set_at: datetime,
    alias_name: str = PRODUCTION,
) -> DataFrame:
    """Call ``promote_run`` for a single run, which may have been saved to ``output_dir`` by the training job."""
    request = spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        timestamp_lit(set_at).alias("requested_at"),
    )
    request = request.withColumn(
        "request_id", F.xxhash64(*request.columns, F.lit(alias_name))
    )
    result = promote_run(spark, data_dir, output_dir, request, alias_name)
    if (status := result.first().status) != "promoted":
        raise ValueError(f"Run {run_id} cannot be promoted: {status}.")
    return result


def serve_promoted_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end: datetime = DEFAULT_GO_LIVE,
    window_days: int = SERVING_WINDOW_DAYS,
) -> DataFrame:
    """Apply the promotion requests, then serve the series whose production model comes from a promoted run."""
    output_dir = resolve_output_dir(spark, output_dir)

    def apply_promotions() -> DataFrame:
        live_models = (
            promote_run(spark, data_dir, output_dir)
            .filter("is_live")
            .select("model_name")
            .distinct()
        )
        series_ticker = F.substr("model_name", F.lit(len(MODEL_PREFIX) + 1)).alias(
            "series_ticker"
        )
        return materialize_sized(live_models.select(series_ticker))

    # Run concurrently: promotion's small jobs leave most cores free for the merge, and the two write different tables.
    series, history = run_together(
        spark,
        apply_promotions,
        lambda: _load_merged_history(spark, data_dir, output_dir),
    )
    return _serve_fresh(series, history, data_dir, output_dir, end, window_days)


def serve_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    series: Sequence[str],
    end: datetime,
    window_days: int = SERVING_WINDOW_DAYS,
) -> DataFrame:
    """Merge newly landed responses into the stored history, then serve the given series.

    Each series uses the features its production model was trained on. Only these series' rows in
    ``session_pnl`` are replaced. Series that cannot be served are recorded in ``skipped_series``.
    """
    series_df = spark.range(1).select(
        F.explode(F.lit(sorted(set(series))).cast("array<string>")).alias(
            "series_ticker"
        )
    )
    return _serve_fresh(
        series_df,
        _load_merged_history(spark, data_dir, output_dir),
        data_dir,
        output_dir,
        end,
        window_days,
    )


def _load_merged_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[DataFrame]:
    """Return the candles and trades after merging in the landed responses."""
    # The upsert leaves one candle per ticker and day, so the version column can be a constant.
    candles = candle_upsert(spark, data_dir, output_dir).withColumn(
        "candle_id", F.lit(0)
    )
    return [candles, trade_merge(spark, data_dir, output_dir)]


def _serve_fresh(
    series: DataFrame,
    history: list[DataFrame],
    data_dir: str,
    output_dir: str,
    end: datetime,
    window_days: int,
) -> DataFrame:
    spark = series.sparkSession
    registry = Registry(spark, data_dir, output_dir)

    def filter_history(df: DataFrame) -> DataFrame:
        recent = df.filter(in_window(end, window_days)).withColumn(
            "series_ticker", extract_series()
        )
        return join_lookup(recent, series, ["series_ticker"], "semi")

    candles, trades = map(filter_history, history)
    positions = publish_last_session(candles, trades, series, registry, output_dir)
    versions = registry.versions().select("model_id", "run_id", "version_no", "n_lags")
    columns = (
        "series_ticker",
        "ticker",
        "bar_date",
        *versions.columns[1:],
        *RESULT_VALUES,
    )
    return join_lookup(positions, versions, ["model_id"]).select(*columns)
