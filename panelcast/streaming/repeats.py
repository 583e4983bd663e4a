"""Map-side deduplication of streaming records before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow record batch.

    Streaming ``dropDuplicates`` has no map-side step, so all copies of a heavily duplicated row would be
    shuffled to one task. Deduplicating first reduces this skew to one copy per several thousand rows.
    """
    return stream.mapInArrow(
        partial(_deduplicate_arrow_batches, keys=list(keys)), stream.schema
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key across all micro-batches."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_place", [np.arange(batch.num_rows)]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_place", "min")]
        )
        yield batch.take(first_indices["_place_min"].combine_chunks())
