from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from panelcast.llm.vocabulary import load_ranks
from tests.llm.brute_force import build_encoder


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()


@pytest.fixture(scope="session")
def encoder(ranks):
    return build_encoder(ranks)


@pytest.fixture(scope="session")
def column_of(medium_dir):
    """Return a function that reads one column of a corpus table into a dict keyed by ID."""

    def read_column(table: str, column: str) -> dict:
        arrow_table = pq.read_table(Path(medium_dir, f"{table}.parquet"))
        return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))

    return read_column


@pytest.fixture
def run_sql(medium_dir):
    """Yield a function that runs a DuckDB statement against the ``documents`` view."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        yield lambda statement: connection.sql(statement).to_arrow_table()
