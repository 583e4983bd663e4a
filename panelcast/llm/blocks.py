"""Helpers for running vectorized functions over size-bounded blocks of text and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.ragged import lengths_to_offsets
from panelcast.session import materialize_sized

Columns = Mapping[str, Any]

BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256

_ROWS_PER_BATCH = 256
_N_SLICES = 64
_PARTITIONS_PER_LANE = 256

_ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    key: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, emitting each block once it reaches ``block_bytes`` of ``text``.

    If ``key`` is given, consecutive rows with the same key are never split across blocks.
    """
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        offsets = buffered_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        split_points = np.arange(batch.num_rows)
        if key:
            keys = batch[key].to_numpy()
            split_points = np.flatnonzero(
                np.append(keys[0] != last_key, keys[1:] != keys[:-1])
            )
            last_key = keys[-1]
        split_offsets = offsets[split_points]
        start = 0
        emitted_bytes = 0
        while (
            split_idx := np.searchsorted(split_offsets, emitted_bytes + block_bytes)
        ) < len(split_points):
            yield pa.concat_batches([*buffer, batch[start : split_points[split_idx]]])
            buffer = []
            start = split_points[split_idx]
            emitted_bytes = split_offsets[split_idx]
        buffer.append(batch[start:])
        buffered_bytes = offsets[-1] - emitted_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields named arrays or lists, casting them to ``schema``.

    If the session has no Arrow batch size limit configured, this sets one suitable for text data.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_LIMIT, str(4 * BLOCK_BYTES))
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def to_array(values, data_type):
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(
                [to_array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, spark_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows, without a shuffle."""
    return map_partitions(
        df, lambda batches: map(func, blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of complete groups, sorted by ``key``. The caller must bound the group size."""
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)
    return map_partitions(
        partitioned_df,
        lambda batches: map(func, blocks(batches, block_bytes, key)),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for logic that cannot be vectorized."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches):
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        )
        for results in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROWS_PER_BATCH
        ):
            yield dict(zip(column_names, zip(*results)))

    return map_partitions(df, process_partition, schema)


def with_text_columns(
    df: DataFrame, func: Callable[[pa.Array], Columns], columns_ddl: str
) -> DataFrame:
    """Add the columns that ``func`` computes from blocks of ``text``, replacing existing columns of the same name."""
    added_schema = StructType.fromDDL(columns_ddl)
    base_df = df.drop(*added_schema.names)

    def append_columns(block):
        return {**dict(zip(block.schema.names, block.columns)), **func(block["text"])}

    return map_blocks(
        base_df, append_columns, StructType([*base_df.schema, *added_schema])
    )


def sum_over_texts(
    df: DataFrame, func: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to each block of ``text`` and sum the resulting arrays, which have a fixed ``shape``.

    Each task emits its partial sum in slices, each slice is reduced by one task, and only the total is collected.
    With many shuffle partitions, the slices are first pre-aggregated on a salted key.
    """

    def sum_blocks(batches):
        total = sum(
            map(func, (block["text"] for block in blocks(batches))), np.zeros(shape)
        )
        for slice_no, values in enumerate(np.array_split(total.ravel(), _N_SLICES)):
            if values.any():
                yield {"slice_no": [slice_no], "values": [values.tobytes()]}

    def sum_slices(batches):
        totals = {}
        for batch in batches:
            for slice_no, values in zip(batch["slice_no"].to_pylist(), batch["values"]):
                totals[slice_no] = totals.get(slice_no, 0) + np.frombuffer(
                    values.as_py()
                )
        yield {
            "slice_no": list(totals),
            "values": [values.tobytes() for values in totals.values()],
        }

    schema = "slice_no INT, values BINARY"
    partial_sums = map_partitions(df.select("text"), sum_blocks, schema)
    if (n_salts := get_shuffle_partitions(df.sparkSession) // _PARTITIONS_PER_LANE) > 1:
        partial_sums = map_partitions(
            partial_sums.repartition("slice_no", F.spark_partition_id() % n_salts),
            sum_slices,
            schema,
        )
    total = np.zeros(shape)
    slices = np.array_split(total.ravel(), _N_SLICES)
    for slice_no, values in map_partitions(
        partial_sums.repartition("slice_no"), sum_slices, schema
    ).collect():
        slices[slice_no] += np.frombuffer(values)
    return total


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for stages whose input size does not reflect their cost."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_sized(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
