"""Score observations as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.times import utc_day
from panelcast.models.serving import answer_observations
from panelcast.operators.aliases import PRODUCTION
from panelcast.operators.observations import parse_observations
from panelcast.operators.skew import join_lookup
from panelcast.session import materialize_sized, resolve_output_dir
from panelcast.sources.registry import Registry
from panelcast.sources.tables import Table, bucket_by_month
from panelcast.streaming.repeats import deduplicate_within_batches
from panelcast.streaming.runner import AVAILABLE_NOW, Pace, start, await_queries

PREDICTION_SCHEMA = "observation_id BIGINT, requested_at TIMESTAMP, model_id BIGINT, n_missing INT, prediction DOUBLE"


def stream_score_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each observation once, using the models that are in production when the stream starts.

    Observations with no production model are written to the ``unanswered`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    job_dir = f"{output_dir}/live_predictions"
    registry = Registry(spark, data_dir, output_dir)
    production_versions = registry.resolve(PRODUCTION).select("model_name", "model_id")
    models = materialize_sized(
        production_versions.join(registry.versions().drop("model_name"), "model_id")
    )
    model_lookup = models.select("model_name", "model_id")
    observations = parse_observations(
        deduplicate_within_batches(
            pace.read(spark, data_dir, "observations"), ["observation_id"]
        )
    )
    month_bucket = bucket_by_month(utc_day("requested_at"))
    unscored = Table(
        spark, f"{job_dir}/unanswered", observations.schema, bucket_by=month_bucket
    )
    predictions = Table(
        spark, f"{job_dir}/predictions", PREDICTION_SCHEMA, bucket_by=month_bucket
    )
    staging_table = Table(spark, f"{job_dir}/last_batch", observations.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage the batch and read it back so its joins use adaptive query execution, which streaming plans lack.
        staging_table.replace(batch)
        staged = staging_table.read()
        unscored.write(
            join_lookup(staged, model_lookup, ["model_name"], "anti"), batch_id
        )
        predictions.write(
            answer_observations(staged, model_lookup, "model_name", models).filter(
                "model_id IS NOT NULL"
            ),
            batch_id,
        )

    await_queries(start(observations, process_batch, f"{job_dir}/state", pace))
    return predictions.read()
