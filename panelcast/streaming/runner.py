"""Start and await streaming queries that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.session import is_local, materialize
from panelcast.sources.catalog import read_stream

# State is never evicted, so keep it off the JVM heap. Session settings take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming query.

    Without an ``interval``, the query processes all available files and terminates. With one, such as
    "1 minute", it polls for new files at that interval until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream, using the configured ``files_per_batch``."""
        return read_stream(spark, data_dir, table_name, self.files_per_batch)


AVAILABLE_NOW = Pace()


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch's new or updated rows and its batch ID.

    After a restart, the last batch may be replayed with the same ID. Tables skip batches already committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # State is committed as the batch is evaluated, so materialize it once even if every table skips the write.
        batch_handler(materialize(batch), batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with _use_state_settings(stream.sparkSession):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config when it starts."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and these partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
