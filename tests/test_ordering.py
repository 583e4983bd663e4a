"""Test the large-group operators against pandas, using skewed data with a single hot key."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators import skew
from panelcast.operators.ordering import (
    describe_by_group,
    add_row_number,
    add_running_max,
)
from tests.support import to_sorted_pandas, make_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng, n = np.random.default_rng(1), 2000
    return pd.DataFrame(
        {
            "key": rng.choice(list("hhhhhhabc"), n),
            "step": rng.permutation(n),
            "wide": rng.normal(size=n) * 10.0 ** rng.integers(-200, 200, n),
            "tied": rng.choice([-1.0, 0.0, 0.0, 2.0, np.nan], n),
            "narrow": 1 + rng.random(n) / 1e6,
        }
    )


def test_row_number_and_running_max_continue_across_partitions(spark, skewed):
    df = spark.createDataFrame(pa.Table.from_pandas(skewed))
    numbered_df = add_row_number(df, ["key"], [F.desc("step")], "place")
    actual = to_sorted_pandas(
        add_running_max(numbered_df, ["key"], ["step"], F.col("narrow"), "peak"),
        ["step"],
    )
    groups = skewed.sort_values("step").groupby("key")
    assert list(actual.place) == list(groups.cumcount(ascending=False) + 1)
    assert list(actual.peak) == list(groups.narrow.cummax())


def test_medians_are_exact(spark, skewed):
    columns = ["wide", "tied", "narrow"]
    df = spark.createDataFrame(pa.Table.from_pandas(skewed))
    actual = to_sorted_pandas(
        describe_by_group(df, ["key"], columns, "variable"), ["key", "variable"]
    )
    groups = skewed.melt("key", columns).groupby(["key", "variable"]).value
    assert list(actual.median_value) == list(groups.median())
    assert list(actual.n_missing) == list(groups.size() - groups.count())


def test_median_handles_distant_or_missing_middle_values(spark):
    df = make_df(
        spark,
        "key STRING, x DOUBLE",
        [("apart", -8.0), ("apart", 1000.0), ("none", None), ("one", 0.0)],
    )
    medians_df = describe_by_group(df, ["key"], ["x"], "column").select(
        "key", "median_value"
    )
    assert collect_sorted_tuples(medians_df) == [
        ("apart", 496.0),
        ("none", None),
        ("one", 0.0),
    ]


def test_hot_key_is_sharded_with_lookup_replicated_to_each_shard(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 300)
    df = spark.createDataFrame(pa.Table.from_pandas(skewed))
    lookup_df = make_df(
        spark, "key STRING, extra INT", [("h", 1), ("h", 2), ("a", 3), ("unused", 4)]
    )

    def count_shard_rows(shard, shard_lookup):
        return pa.table(
            {
                "key": shard["key"][:1],
                "n_rows": [len(shard)],
                "n_lookup": [len(shard_lookup)],
            }
        )

    schema = StructType.fromDDL("key STRING, n_rows INT, n_lookup INT")
    shard_counts = to_sorted_pandas(
        skew.apply_in_shards(df, lookup_df, ["key"], ["step"], count_shard_rows, schema)
    )
    assert shard_counts.n_rows.max() < 360 and shard_counts.n_rows.sum() == len(skewed)
    assert set(zip(shard_counts.key, shard_counts.n_lookup)) == {
        ("h", 2),
        ("a", 1),
        ("b", 0),
        ("c", 0),
    }


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined_df = skew.join_lookup(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
