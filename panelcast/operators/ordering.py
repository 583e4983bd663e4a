"""Running aggregates, ranks and medians for groups that are too large for a single task.

A window function shuffles an entire group to one task. These operators instead range-partition the rows,
scan each partition independently, and get its offset from a window over the small set of partition totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.skew import join_lookup
from panelcast.session import materialize, materialize_sized

Order = Sequence[Column | str]

# True if any of the n ranks ending at n_so_far differs from the median rank by less than 1.
_CONTAINS_MEDIAN_SQL = "n > 0 AND n_so_far - n < middle AND n_so_far > middle - 1"


def highest(df: DataFrame, column: str, default: int = 0) -> int:
    """Return a column's maximum without a shuffle, or ``default`` if it has no non-null values."""
    top_row = df.select(column).orderBy(F.desc(column)).first()
    return default if top_row is None or top_row[0] is None else top_row[0]


def add_running_total(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    return _add_running_aggregate(
        df,
        keys,
        order,
        value,
        name,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def add_running_max(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group, including the current row and ignoring nulls."""
    return _add_running_aggregate(df, keys, order, value, name, F.max, F.greatest)


def add_running_min(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add the running minimum of ``value`` within each group, including the current row and ignoring nulls."""
    return _add_running_aggregate(df, keys, order, value, name, F.min, F.least)


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_running_total(df, keys, order, F.lit(1), name)


def _add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure that both reads see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(agg_func(value).alias("_total"))
        .select(
            *partition_keys,
            agg_func(F.col("_total")).over(preceding_window).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = combine_func(F.col("_carried"), agg_func(value).over(running_window))
    return partitioned_df.join(partition_offsets, partition_keys).select(
        *df.columns, result.alias(name)
    )


def describe_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute non-null and null counts, min, max, mean and exact median per group and column.

    Spark's ``median`` buffers a group's values in one task's memory. To avoid that, the first pass buckets
    values by order of magnitude, and the second ranks only the values in the buckets containing the median.
    ``df`` is read twice. The output column ``label_col`` holds the name of each described column.
    """
    group_keys = [*keys, "column_no"]
    values = F.posexplode(F.expr(f"array({', '.join(columns)})")).alias(
        "column_no", "value"
    )
    summary = materialize_sized(
        _summarize_buckets(df.select(*keys, values), group_keys)
    )

    bounds = summary.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(column_no, bracket))) AS brackets")
    )
    candidates = (
        join_lookup(df, bounds, keys)
        .select(*keys, "brackets", values)
        .filter(
            "value BETWEEN brackets[column_no].bracket.low AND brackets[column_no].bracket.high"
        )
        .groupBy(
            *group_keys, "value", F.expr("brackets[column_no].bracket.middle AS middle")
        )
        .agg(F.count("*").alias("n"))
    )
    medians = (
        add_running_total(candidates, group_keys, ["value"], F.col("n"), "n_so_far")
        .filter(_CONTAINS_MEDIAN_SQL)
        .groupBy(*group_keys)
        .agg(F.avg("value").alias("median_value"))
    )
    stat_cols = (
        "n_present",
        "n_missing",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
    )
    column_name = F.lit(list(columns))[F.col("column_no")].alias(label_col)
    return summary.join(medians, group_keys, "left").select(
        *keys, column_name, *stat_cols
    )


def _summarize_buckets(values_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute all statistics except the median, plus its bounds (``bracket``) and rank within them (``middle``)."""
    # Monotonic log-scale buckets, two per power of two. The offset keeps the smallest positive double above zero.
    bucket = F.expr(
        "IF(value = 0, 0, signum(value) * floor(2 * log2(abs(value)) + 2200))"
    ).cast("int")
    bucket_stats = values_df.groupBy(*group_keys, bucket.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("value").alias("total"),
    )
    window = Window.partitionBy(*group_keys)
    ranks = {
        "n_so_far": F.sum("n").over(window.orderBy("band")),
        "middle": (F.sum("n").over(window) + 1) / 2,
    }
    bound_exprs = {
        "low": "min(low)",
        "high": "max(high)",
        "middle": "max(middle - n_so_far + n)",
    }
    fields = ", ".join(
        f"{expr} FILTER (WHERE {_CONTAINS_MEDIAN_SQL}) AS {name}"
        for name, expr in bound_exprs.items()
    )
    return (
        bucket_stats.withColumns(ranks)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_present"),
            (F.sum("n_rows") - F.sum("n")).alias("n_missing"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_value"),
            F.expr(f"struct({fields}) AS bracket"),
        )
    )
