from __future__ import annotations

from collections import Counter
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.sources import tables
from panelcast.sources.files import StoredPath
from panelcast.sources.tables import Table, bucket_by_ticker, overwrite_table
from tests.support import (
    count_jobs,
    list_current_files,
    make_df,
    count_commits,
    stopping_in,
    collect_sorted_tuples,
)

SCHEMA = "name STRING, amount INT"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def keyed(spark, output_dir) -> Table:
    return Table(spark, f"{output_dir}/amounts", SCHEMA, key=["name"])


def test_unwritten_table_is_empty(keyed):
    assert (keyed.exists(), keyed.progress(), collect_sorted_tuples(keyed.read())) == (
        False,
        None,
        [],
    )


def test_write_without_key_appends(spark, output_dir, rows):
    table = Table(spark, output_dir, SCHEMA)
    table.write(rows(("a", 1)))
    table.write(rows(("a", 1)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]


def test_upsert_replaces_only_rows_with_matching_keys(keyed, rows):
    keyed.write(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    snapshot_df = keyed.read()
    keyed.write(rows(("a", 5), ("d", 6), ("d", 7)), clear=rows(("a", 0), ("c", 0)))
    assert collect_sorted_tuples(keyed.read()) == [
        ("a", 5),
        ("b", 3),
        ("d", 6),
        ("d", 7),
    ]
    assert len(collect_sorted_tuples(snapshot_df.where("name = 'a'"))) == 2


def test_write_skips_already_committed_progress(keyed, rows):
    for progress, amount in [(0, 1), (0, 2), (1, 3), (0, 4)]:
        keyed.write(rows(("a", amount)), progress)
    assert (
        keyed.progress(),
        collect_sorted_tuples(keyed.read()),
        collect_sorted_tuples(keyed.last_write()),
    ) == (1, [("a", 3)], [("a", 3)])


def test_uncommitted_write_is_not_visible(keyed, rows):
    keyed.write(rows(("a", 1)), progress=1)
    with stopping_in("amounts"):
        keyed.replace(rows(("b", 2)), progress=2)
    assert (keyed.progress(), collect_sorted_tuples(keyed.read())) == (1, [("a", 1)])
    keyed.write(rows(("c", 3)), progress=2)
    assert collect_sorted_tuples(keyed.read()) == [("a", 1), ("c", 3)]


def test_compaction_preserves_rows_progress_and_old_commits(
    keyed, rows, output_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    for progress, name in enumerate("abab"):
        keyed.write(rows((name, progress)), progress)
    current_commits = {
        file.parent.name for file in list_current_files(output_dir, "amounts", "*")
    }
    assert (current_commits, keyed.progress()) == (
        {"commit=00000004", "commit=00000005"},
        3,
    )
    assert collect_sorted_tuples(keyed.read()) == [("a", 2), ("b", 3)]
    assert count_commits(output_dir, "amounts") == 5


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_overwrite_replaces_table_and_preserves_unrelated_files(
    rows, output_dir, file_format
):
    write_options = {"partition_by": ["amount"], "file_format": file_format}
    special_char_rows = [(' a,"b"\\\r\n ', 1), ("#\t\x00é\U0001f600", 2)]
    assert (
        sorted(
            collect_sorted_tuples(
                overwrite_table(
                    rows(*special_char_rows), output_dir, **write_options
                ).read()
            )
        )
        == special_char_rows
    )
    unrelated_file = Path(output_dir, "notes.txt")
    unrelated_file.touch()
    assert (
        collect_sorted_tuples(
            overwrite_table(rows(), output_dir, **write_options).read()
        )
        == []
    )
    assert unrelated_file.exists()


def test_only_large_partitions_are_split_into_multiple_files(spark, output_dir):
    skewed_df = spark.range(0, 1000, numPartitions=5).selectExpr(
        "id", "IF(id < 900, 'hot', string(id % 3)) AS name"
    )
    assert (
        overwrite_table(skewed_df, output_dir, partition_by=["name"], rows_per_file=100)
        .read()
        .count()
        == 1000
    )
    file_counts = Counter(
        file.parent.name for file in Path(output_dir).rglob("*.parquet")
    )
    assert file_counts.pop("name=hot") > 1 and list(file_counts.values()) == [1, 1, 1]


@pytest.mark.parametrize("rows_per_file", [70, 1000])
def test_partition_sort_order_is_preserved_across_files(
    spark, output_dir, rows_per_file
):
    df = spark.range(0, 900, numPartitions=5).selectExpr(
        "hash(id) AS amount", "'hot' AS name"
    )
    overwrite_table(
        df,
        output_dir,
        partition_by=["name"],
        sort_by=[F.desc("amount")],
        rows_per_file=rows_per_file,
    )
    amounts = pd.concat(
        map(pd.read_parquet, list_current_files(output_dir, "", "*"))
    ).amount
    assert len(amounts) == 900 and amounts.is_monotonic_decreasing


def test_recovers_from_stale_or_truncated_current_manifest(keyed, rows):
    keyed.write(rows(("a", 1)), progress=1)
    manifest_path = Path(keyed.path, tables.CURRENT)
    stale_manifest = manifest_path.read_text()
    keyed.write(rows(("b", 2)), progress=2)
    for text in (stale_manifest, stale_manifest[:9]):
        StoredPath(keyed.spark, str(manifest_path)).write_text(text)
        assert (keyed.progress(), collect_sorted_tuples(keyed.read())) == (
            2,
            [("a", 1), ("b", 2)],
        )
    keyed.write(rows(("b", 2)), progress=2)
    assert len({file.parent for file in list_current_files(keyed.path, "", "*")}) == 2


def test_single_ticker_write_reads_and_rewrites_only_its_bucket(spark, output_dir):
    table = Table(
        spark,
        output_dir,
        "ticker STRING, amount BIGINT",
        key=["ticker"],
        bucket_by=bucket_by_ticker(4),
    )
    table.write(spark.range(40).selectExpr("string(id) AS ticker", "id AS amount"))
    ticker_df = spark.range(1, numPartitions=1).select(F.lit("7").alias("ticker"))
    bucket = f"bucket={ticker_df.select(bucket_by_ticker(4)).first()[0]}"
    for amount in range(tables.MAX_DELTAS):
        table.write(ticker_df.withColumn("amount", F.lit(amount).cast("bigint")))

    # The next write triggers compaction, which must access only this bucket's directories in earlier commits.
    with (
        mock.patch.object(tables, "StoredPath", wraps=StoredPath) as path_spy,
        mock.patch.object(tables, "_load", wraps=tables._load) as load_spy,
    ):
        table.write(ticker_df.withColumn("amount", F.lit(-1).cast("bigint")))
        assert collect_sorted_tuples(table.read(ticker_df).where("ticker = '7'")) == [
            ("7", -1)
        ]
    accessed_entries = {
        Path(call.args[1]).relative_to(output_dir).parts[0]
        for call in path_spy.call_args_list
    }
    assert accessed_entries == {
        tables.CURRENT,
        "commit=00000066",
        "commit=00000067",
        "commit=00000068",
    }
    assert {
        Path(directory).name
        for call in load_spy.call_args_list
        for directory in call.args[1]
    } == {bucket}
    current_dirs = {
        file.parent.relative_to(output_dir).parts
        for file in list_current_files(output_dir, "", "*")
    }
    assert {commit for commit, name in current_dirs if name != bucket} == {
        "commit=00000001"
    } and len(current_dirs) == 5
    assert table.read().count() == 40


@pytest.fixture
def many_folders(spark, rows, output_dir) -> Table:
    table = Table(
        spark,
        output_dir,
        SCHEMA,
        key=["name"],
        partition_by=["name"],
        rows_per_file=tables.ONE_FILE,
    )
    table.write(rows(*((f"n{i}", i) for i in range(80))))
    return table


def test_file_listing_is_cached_until_next_write(spark, rows, many_folders):
    first_df = many_folders.read()
    assert count_jobs(spark, many_folders.read) == 0
    second_df = many_folders.read()
    assert (
        first_df.join(second_df, first_df.amount == second_df.amount + 1).count() == 79
    )

    Table(spark, many_folders.path, SCHEMA, key=["name"], partition_by=["name"]).write(
        rows(("n0", -1))
    )
    assert collect_sorted_tuples(many_folders.read().where("name = 'n0'")) == [
        ("n0", -1)
    ]
    assert collect_sorted_tuples(first_df.where("name = 'n0'")) == [("n0", 0)]


def _get_max_tasks_per_stage(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    count_jobs(spark, lambda: (sc.setJobGroup(job_group, "lists folders"), action()))
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)


def test_partition_discovery_parallelism_is_capped_unless_configured(
    spark, many_folders, configure
):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    assert (
        _get_max_tasks_per_stage(spark, "locate", many_folders.locations)
        <= 4 * spark.sparkContext.defaultParallelism
    )
    assert (
        many_folders.locations().count() == 80
        and spark.conf.get(config_key, None) is None
    )
    configure({config_key: 3})
    assert (
        _get_max_tasks_per_stage(spark, "locate as told", many_folders.locations) == 3
    )


def test_read_locations_avoids_one_listing_task_per_directory(spark, many_folders):
    locations_df = many_folders.locations()
    results = []

    def read_partitions() -> None:
        results.append(
            tables.read_locations(
                locations_df, many_folders.path, "parquet", "amount INT"
            )
        )

    assert (
        _get_max_tasks_per_stage(spark, "read back", read_partitions)
        <= 4 * spark.sparkContext.defaultParallelism
    )
    assert dict(collect_sorted_tuples(results[0].select("name", "amount"))) == {
        f"n{i}": i for i in range(80)
    }
