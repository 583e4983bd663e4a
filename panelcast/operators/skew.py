"""Join and grouping operators for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.session import materialize_sized

TASK_LIMIT_SETTING = "spark.panelcast.maxValuesPerTask"
DEFAULT_TASK_LIMIT = 10_000_000

# A binned value uses one eighth of the memory of a double.
BINNED_LIMIT_SETTING = "spark.panelcast.maxBinnedValuesPerTask"
DEFAULT_BINNED_LIMIT = 8 * DEFAULT_TASK_LIMIT

ROWS_PER_SHARD = 50_000

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``version`` for each key.

    Rows with the same key and version must be exact duplicates. Uses an aggregation instead of a
    ranking window so that duplicates are combined before the shuffle.
    """
    latest_values = [F.max_by(name, version).alias(name) for name in columns]
    return rows.groupBy(*keys).agg(F.max(version).alias(version), *latest_values)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key but grows with the data.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits
    the skewed partitions of ``rows``. Splitting requires both sides to come directly from a shuffle,
    which an aggregated lookup does not; the rebalance hint adds that shuffle.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Return the keys with more than ``rows_per_shard`` rows, with their shard count in ``_n_shards``."""
    shard_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("_n_shards")
    )
    return materialize_sized(shard_counts.where("_n_shards > 1"))


def add_shard_id(
    rows: DataFrame, skewed_keys: DataFrame, hash_cols: Sequence[str] | None
) -> DataFrame:
    """Add a ``_shard`` salt by hashing ``hash_cols``. Without them, replicate each row to all shards of its key."""
    n_shards = F.coalesce("_n_shards", F.lit(1))
    shard = (
        F.pmod(F.xxhash64(*hash_cols), n_shards)
        if hash_cols
        else F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    return rows.join(skewed_keys, skewed_keys.drop("_n_shards").columns, "left").select(
        *rows.columns, shard.alias("_shard")
    )


def apply_in_shards(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    function: CogroupFunction,
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each shard of a key's rows, along with all ``lookup`` rows for that key.

    Skewed keys are salted into shards of about ``ROWS_PER_SHARD`` rows by hashing ``hash_cols``, and
    only their lookup rows are replicated. ``rows`` is scanned twice, first to count the rows per key.
    """
    skewed_keys = find_skewed_keys(rows, keys, ROWS_PER_SHARD)
    salted_rows = add_shard_id(rows, skewed_keys, hash_cols)
    replicated_lookup = add_shard_id(lookup, skewed_keys, None)
    return apply_to_cogroups(
        salted_rows, replicated_lookup, [*keys, "_shard"], function, schema
    )


def apply_to_cogroups(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    function: CogroupFunction,
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each group of ``rows``, cogrouped with the matching ``lookup`` rows.

    Each group is loaded into memory, so the caller must bound its size.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())

    def group_by_keys(df: DataFrame) -> GroupedData:
        # Assign new column IDs to avoid ambiguous references, as both sides often share the same lineage.
        return df.toDF(*df.columns).groupBy(*keys)

    def apply(group, lookup_group):
        return _conform_to_schema(
            function(group, lookup_group) if group.num_rows else group, arrow_schema
        )

    return (
        group_by_keys(rows)
        .cogroup(group_by_keys(lookup))
        .applyInArrow(apply, schema.toNullable())
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    output_ddl: str,
) -> DataFrame:
    """Apply ``function`` to each group and return the keys plus the columns declared in ``output_ddl``.

    Each group is loaded into memory, so the caller must bound its size.
    """
    keys = list(keys)
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply(group):
        result = function(group)
        return _conform_to_schema(add_group_keys(group, keys, result), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def add_group_keys(group: pa.Table, keys: Sequence[str], result: pa.Table) -> pa.Table:
    """Append the key columns of ``group`` to every row of ``result``."""
    first_row_indices = np.zeros(result.num_rows, dtype=np.int64)
    for key in keys:
        result = result.append_column(key, group[key].take(first_row_indices))
    return result


def task_limit(spark: SparkSession) -> int:
    """Return the maximum number of values per task for a single fit. Larger fits are distributed across tasks."""
    return int(spark.conf.get(TASK_LIMIT_SETTING, str(DEFAULT_TASK_LIMIT)))


def get_max_binned_values(spark: SparkSession) -> int:
    """Return the maximum number of binned values per task, falling back to the task limit if only that is set."""
    return int(
        spark.conf.get(
            BINNED_LIMIT_SETTING,
            spark.conf.get(TASK_LIMIT_SETTING, str(DEFAULT_BINNED_LIMIT)),
        )
    )


def _conform_to_schema(result: pa.Table, schema: pa.Schema) -> pa.Table:
    return (
        result.select(schema.names).cast(schema)
        if result.num_rows
        else schema.empty_table()
    )
