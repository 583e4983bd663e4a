"""Test helpers for running DuckDB queries, comparing tables and inspecting job output."""

from __future__ import annotations

import itertools
import json
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.catalog import SCHEMAS
from panelcast.sources.tables import CURRENT, Manifest, Table


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the given rows as Parquet input tables. Omitted tables are written empty; omitted values are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def list_latest_commit_files(output_dir: str, table: str, pattern: str) -> list[Path]:
    """List the part files matching ``pattern`` in a table's latest commit."""
    files = max(Path(output_dir, table).glob("commit=*")).rglob(pattern)
    return sorted(file for file in files if file.name.startswith("part-"))


def last_write(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the latest commit of a Parquet table."""
    return spark.read.parquet(str(max(Path(output_dir, table).glob("commit=*"))))


def count_commits(output_dir: str, table: str) -> int:
    return len(list(Path(output_dir, table).glob("commit=*/_manifest.json")))


def list_current_files(output_dir: str, table: str, pattern: str) -> list[Path]:
    """List a table's part files via its ``_current.json`` manifest, as an external reader would."""
    folders = json.loads(Path(output_dir, table, "_current.json").read_text())[
        "folders"
    ]
    return sorted(
        file
        for folder in folders
        for file in Path(output_dir, table, folder).rglob(f"part-{pattern}")
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action`` across all threads."""

    def run_marker_job() -> int:
        spark.sparkContext.setJobGroup(
            group_id := uuid.uuid4().hex, "marks a place among the job ids"
        )
        spark.range(1).collect()
        while not (
            job_ids := spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)
        ):
            time.sleep(0.01)
        return job_ids[0]

    start_job_id = run_marker_job()
    action()
    return run_marker_job() - start_job_id - 1


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_in(table: str, after_writes: int = 0) -> Iterator[None]:
    """Simulate a crash in a write to ``table``, after writing its data files but before publishing its manifest."""
    original_publish = Table._publish
    write_counter = itertools.count()

    def publish_or_fail(self: Table, manifest: Manifest, *names: str) -> None:
        if (
            self.path.endswith(f"/{table}")
            and CURRENT not in names
            and next(write_counter) == after_writes
        ):
            raise Stopped("Stopped on purpose")
        original_publish(self, manifest, *names)

    with mock.patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match="Stopped on purpose"
    ):
        yield


def to_sorted_pandas(
    data: DataFrame | pa.Table, sort_columns: Sequence[str] = ()
) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-11
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-8, atol=atol, err_msg=field.name
            )
        else:
            assert actual_column.equals(expected_column), f"{field.name} differs"
