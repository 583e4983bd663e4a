"""Read landed API responses and route invalid pages and records to a quarantine table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.skew import join_lookup
from panelcast.session import materialize, run_together
from panelcast.sources import pages
from panelcast.sources.catalog import read_table
from panelcast.sources.tables import Table

MAX_BROADCAST_BYTES = 64 << 20

# Per-key overhead in a broadcast table, excluding the key's own bytes.
_ENTRY_BYTES = 48

QUARANTINE_SCHEMA = "source_table STRING, page_id BIGINT, subject STRING, http_status INT, reason STRING, content STRING"


def quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of invalid pages and rejected records. Reprocessing a page replaces its existing rows."""
    return Table(
        spark,
        f"{output_dir}/quarantine",
        QUARANTINE_SCHEMA,
        key=("source_table", "page_id"),
    )


def parse_landed(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Parse one of the four response tables, returning both valid and invalid records.

    ``wanted`` holds the distinct series or tickers to filter responses by. If it is small enough to broadcast,
    the filter is applied before parsing. Otherwise it is applied afterwards, because parsing is cheaper than
    shuffling the raw payloads.
    """
    responses = read_table(spark, data_dir, source_table)
    parse = pages.PARSERS[source_table]
    if wanted is None:
        return parse(responses)
    (join_key,) = wanted.columns
    if (
        wanted.agg(
            F.zeroifnull(F.sum(F.octet_length(join_key) + _ENTRY_BYTES))
        ).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return parse(responses.join(F.broadcast(wanted), join_key, "semi"))
    return join_lookup(parse(responses), wanted.toDF("subject"), ["subject"], "semi")


def quarantine_invalid_records(
    output_dir: str, *parsed_dfs: DataFrame, strict: bool = False
) -> list[DataFrame]:
    """Quarantine invalid records and return the valid records from each parsed DataFrame.

    If ``strict`` is set, an unparseable number raises ``ValueError`` after the quarantine table is written.
    """
    spark = parsed_dfs[0].sparkSession
    materialized_dfs = run_together(
        spark, *(partial(materialize, df) for df in parsed_dfs)
    )
    invalid_records = reduce(DataFrame.unionByName, map(pages.faults, materialized_dfs))
    quarantine = quarantine_table(spark, output_dir)
    quarantine.write(invalid_records)
    if strict and not invalid_records.filter("reason = 'unreadable_number'").isEmpty():
        raise ValueError(
            f"The responses hold unreadable numbers; see {quarantine.path}."
        )
    return [pages.filter_valid_records(df) for df in materialized_dfs]


def read_landed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *source_tables: str,
    strict: bool = False,
) -> list[DataFrame]:
    """Return the valid records from each of the given response tables and quarantine the rest."""
    return quarantine_invalid_records(
        output_dir,
        *(parse_landed(spark, data_dir, name) for name in source_tables),
        strict=strict,
    )
