"""Spark session setup and helpers for the shared directory that holds checkpoints and default outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # A response can reach 300 KB, so the default 4096 rows per batch could use over a gigabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Joins on a series or run key rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feature generation multiplies row size and compute cost, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The jobs repeat the same wide plans; these settings reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="panelcast-")
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under ``outputs`` in the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/outputs/{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under ``scratch`` in the shared directory, safe to delete once the application ends."""
    return f"{get_shared_dir(spark)}/scratch/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result is computed once and survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_sized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so the planner has accurate size statistics.

    A checkpoint from ``materialize`` inherits its plan's size estimate, which multiplies with every join. Use this
    for iterative state and for lookups, so small ones are broadcast before the large side is shuffled.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_together(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
