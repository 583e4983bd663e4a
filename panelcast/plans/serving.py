"""Serve registered models: score observations and compute the daily portfolio and its PnL.

Each job loads the models in the input tables as well as those published to its ``output_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import build_schema_ddl
from panelcast.functions.names import to_model_name, extract_series
from panelcast.functions.times import in_window, utc_day
from panelcast.models.boosting import fit_boosted
from panelcast.models.serving import (
    answer_observations,
    build_model_inputs,
    score,
    serve_last_session,
)
from panelcast.models.settings import DEFAULT_SETTINGS, Settings, settings_column
from panelcast.operators import aliases, panel, portfolio
from panelcast.operators.aliases import CHALLENGER, PRODUCTION
from panelcast.operators.backtest import compute_error_and_pnl
from panelcast.operators.features import DEFAULT_MIN_OBS, feature_vector, row_hash
from panelcast.operators.observations import parse_observations
from panelcast.operators.performance import RESULT_VALUES, add_signal_and_pnl
from panelcast.operators.replay import Replay
from panelcast.operators.skew import join_lookup
from panelcast.operators.timeline import Timeline
from panelcast.plans.features import build_training_rows
from panelcast.session import materialize, resolve_output_dir, run_together
from panelcast.sources.catalog import read_history, read_table
from panelcast.sources.documents import write_documents
from panelcast.sources.registry import Registry
from panelcast.sources.tables import Table, overwrite_table

SERVING_WINDOW_DAYS = 40
SERVING_TIME = time(12, tzinfo=UTC)
DEFAULT_SERVING_END = datetime.combine(date(2026, 3, 1), SERVING_TIME)
DEFAULT_BACKFILL = (date(2026, 2, 1), date(2026, 2, 28))

POSITION_COLUMNS = (
    "series_ticker",
    "ticker",
    "bar_date",
    "model_id",
    "y_true",
    "y_hat",
    "weight AS signal",
    "weighted_pnl AS pnl",
)
POSITION_SCHEMA = f"series_ticker STRING, ticker STRING, bar_date DATE, model_id BIGINT, {build_schema_ddl(RESULT_VALUES)}"


def session_pnl_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the daily job's output table, keyed by series and date."""
    layout = {
        "key": ["series_ticker", "bar_date"],
        "partition_by": ["bar_date"],
        "sort_by": ["ticker"],
    }
    return Table(spark, f"{output_dir}/session_pnl", POSITION_SCHEMA, **layout)


def session_history_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the output table for backfills of the daily job, keyed by run date."""
    layout = {"key": ["run_date"], "partition_by": ["run_date"], "sort_by": ["ticker"]}
    return Table(
        spark,
        f"{output_dir}/session_pnl_history",
        f"run_date DATE, {POSITION_SCHEMA}",
        **layout,
    )


def resolve_model_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each model name and alias to a version; 'removed' and 'dangling' aliases cannot be served."""
    registry = Registry(spark, data_dir, resolve_output_dir(spark, output_dir))
    return aliases.describe_aliases(registry.changes(), registry.versions())


def score_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each observation with the production version of its model, and write the ``predictions`` table.

    Omitted or unparseable features are treated as missing and follow each split's default direction.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = Registry(spark, data_dir, output_dir)
    observations = parse_observations(read_table(spark, data_dir, "observations"))
    models = registry.resolve(PRODUCTION).select("model_name", "model_id")
    predictions = answer_observations(
        observations, models, "model_name", registry.versions()
    )
    columns = ("observation_id", "model_name", "model_id", "n_missing", "prediction")
    return overwrite_table(
        predictions.select(*columns), f"{output_dir}/predictions"
    ).read()


def score_observations_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproduce past predictions using the model that was in production at the time of each request."""
    registry = Registry(spark, data_dir, resolve_output_dir(spark, output_dir))
    observations = read_table(spark, data_dir, "observations")
    requests = observations.select(
        "observation_id", "model_name", "requested_at"
    ).distinct()
    aliases_as_of = aliases.model_ids_as_of(
        requests, registry.changes(PRODUCTION), "requested_at"
    )
    models = aliases.get_loadable_aliases(aliases_as_of, registry.versions()).select(
        "observation_id", "model_id", "version_no"
    )
    predictions = answer_observations(
        parse_observations(observations), models, "observation_id", registry.versions()
    )
    return predictions.select(
        "observation_id", "requested_at", "model_id", "version_no", "prediction"
    )


def train_and_score_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model per series on its complete rows, then score observations with the saved models.

    The training data has no missing values, so each split routes them to the child with the most training rows.
    """
    matrix = build_training_rows(spark, data_dir)
    train_df = materialize(
        matrix.select(
            to_model_name().alias("model_name"), row_hash(), feature_vector(), "target"
        )
    )
    fit_specs = train_df.groupBy("model_name").agg(
        F.count("*").alias("n_train"), settings_column(settings)
    )
    fitted = fit_boosted(train_df, fit_specs, ["model_name"]).select(
        "*", settings_column(settings)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/trained_models"
    models = overwrite_table(
        fitted.withColumn("model_id", F.monotonically_increasing_id()), path
    ).read()
    observations = parse_observations(read_table(spark, data_dir, "observations"))
    predictions = answer_observations(
        observations,
        models.select("model_name", "model_id", "n_train"),
        "model_name",
        models,
    )
    has_model = "model_id IS NOT NULL AS has_model"
    return predictions.selectExpr(
        "observation_id", has_model, "n_train", "n_missing", "prediction"
    )


def registered_model_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each series' production and challenger models on the dates after the newer one was created."""
    registry = Registry(spark, data_dir, resolve_output_dir(spark, output_dir))
    cutoff_date = utc_day(
        F.max("created_at").over(Timeline(("model_name",)).whole)
    ).alias("last_seen")
    models = registry.resolve(PRODUCTION, CHALLENGER)
    matrix = build_model_inputs(
        panel.build_daily_panel(*read_history(spark, data_dir)), models, DEFAULT_MIN_OBS
    )
    model_cutoffs = models.select("model_name", "alias_name", "model_id", cutoff_date)
    timeline = Timeline(("series_ticker", "alias_name", "model_id"))
    out_of_sample = materialize(
        join_lookup(
            matrix.withColumn("model_name", to_model_name()),
            model_cutoffs,
            ["model_name"],
        )
        .filter("bar_date > last_seen")
        .select(*timeline.columns, row_hash(), "features", "y_true")
    )
    return compute_error_and_pnl(
        add_signal_and_pnl(score(out_of_sample, registry.versions(), ["row_hash"])),
        timeline,
    )


def yesterday_pnl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end: datetime = DEFAULT_SERVING_END,
    window_days: int = SERVING_WINDOW_DAYS,
    series: Sequence[str] = (),
) -> DataFrame:
    """Run the daily job: compute each production model's weights and PnL for its series' last completed session.

    Reads only the ``window_days`` up to ``end``. Results replace the rows with the same series and date in
    ``session_pnl``. Series with 'too_few_dates' or 'no_model' are recorded in ``skipped_series``.
    Each model uses the number of lags it was trained on. If ``series`` is non-empty, only those are served.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    predicate = in_window(end, window_days) & (
        extract_series().isin(*series) if series else F.lit(True)
    )
    candles, trades = (df.filter(predicate) for df in read_history(spark, data_dir))
    expected_series = candles.select(extract_series().alias("series_ticker")).distinct()
    return publish_last_session(
        candles,
        trades,
        expected_series,
        Registry(spark, data_dir, output_dir),
        output_dir,
    )


def publish_last_session(
    candles: DataFrame,
    trades: DataFrame,
    series: DataFrame,
    registry: Registry,
    output_dir: str,
) -> DataFrame:
    """Serve the production models on a window of history, then write the positions and any skipped ``series``."""
    spark = candles.sparkSession
    served = serve_last_session(
        panel.build_daily_panel(candles, trades),
        registry.resolve(PRODUCTION),
        registry.versions(),
    )
    positions = served.positions.selectExpr(*POSITION_COLUMNS)
    skipped = (
        series.join(served.sessions, "series_ticker", "left")
        .filter("model_id IS NULL")
        .selectExpr(
            "series_ticker",
            "IF(bar_date IS NULL, 'too_few_dates', 'no_model') AS reason",
        )
    )
    table = session_pnl_table(spark, output_dir)
    run_together(
        spark,
        lambda: table.write(positions),
        lambda: overwrite_table(skipped, f"{output_dir}/skipped_series"),
    )
    return positions


def yesterday_pnl_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end: datetime = DEFAULT_SERVING_END,
    window_days: int = SERVING_WINDOW_DAYS,
    series: Sequence[str] = (),
) -> DataFrame:
    """Run the daily job, write one JSON document per series, and return each series' portfolio metrics."""
    output_dir = resolve_output_dir(spark, output_dir)
    positions = materialize(
        yesterday_pnl(spark, data_dir, output_dir, end, window_days, series)
    )
    export_df = positions
    if series:
        # Preserve the other series' documents by rebuilding them from their latest stored sessions.
        other_positions = (
            session_pnl_table(spark, output_dir)
            .read()
            .filter(~F.col("series_ticker").isin(*series))
        )
        latest_dates = other_positions.groupBy("series_ticker").agg(
            F.max("bar_date").alias("bar_date")
        )
        export_df = positions.unionByName(
            join_lookup(other_positions, latest_dates, latest_dates.columns)
        )
    path = f"{output_dir}/session_documents"
    write_documents(
        export_df, path, "series_ticker", "ticker", "prediction", RESULT_VALUES
    )
    weights = positions.withColumnsRenamed({"signal": "weight", "pnl": "weighted_pnl"})
    summary = weights.groupBy("series_ticker", "bar_date", "model_id").agg(
        *portfolio.portfolio_metrics()
    )
    return summary.withColumnRenamed("book_pnl", "total_pnl")


def yesterday_pnl_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: tuple[date, date] = DEFAULT_BACKFILL,
    window_days: int = SERVING_WINDOW_DAYS,
) -> DataFrame:
    """Backfill the daily job over the ``run_dates`` range, using only data available by noon UTC on each date.

    All dates run as one job. A rerun replaces only its own dates in ``session_pnl_history``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = Registry(spark, data_dir, output_dir)
    replay = Replay(*run_dates, SERVING_TIME)
    panels = replay.panels(*read_history(spark, data_dir), window_days)
    aliases_as_of = aliases.get_current_aliases(
        replay.alias_changes(registry.changes(PRODUCTION)), ["run_date"]
    )
    models = aliases.get_loadable_aliases(aliases_as_of, registry.versions())
    served = serve_last_session(panels, models, registry.versions(), ["run_date"])
    positions = served.positions.selectExpr("run_date", *POSITION_COLUMNS)
    session_history_table(spark, output_dir).write(
        positions, clear=replay.run_dates(spark)
    )
    return positions
