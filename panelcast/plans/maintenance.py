"""Incremental table maintenance. Each job creates its table on the first run and updates it on later runs.

Each table commits its progress watermark atomically with its rows, so a job can be interrupted at any
point and rerun safely, and it reads only unprocessed input. Responses are tracked by ``page_id`` and
stored history by file, so records in either may arrive arbitrarily late.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    CANDLE_VALUE_COLUMNS,
    SIDE_VOLUME_COLUMNS,
    TRADE_COLUMNS,
    feature_names,
    build_schema_ddl,
)
from panelcast.operators.features import build_feature_matrix
from panelcast.operators.panel import (
    CELL_SCHEMA,
    build_cells,
    get_latest_candles,
    merge_cells,
    cells_to_panel,
)
from panelcast.operators.timeline import TICKER_DAYS
from panelcast.session import materialize, materialize_sized, resolve_output_dir
from panelcast.sources.arrivals import ArrivalLog
from panelcast.sources.catalog import TRADE_SCHEMA, read_table
from panelcast.sources.landing import quarantine_invalid_records
from panelcast.sources.pages import parse_candle_pages, parse_trade_pages
from panelcast.sources.tables import Table

DEFAULT_FIRST_LOAD_END = datetime(2026, 2, 1, tzinfo=UTC)

DAY_KEY = TICKER_DAYS.columns
CANDLE_STORE_SCHEMA = f"ticker STRING, bar_date DATE, ts TIMESTAMP, {build_schema_ddl(CANDLE_VALUE_COLUMNS)}, outcome STRING"
FEATURE_VALUES = [*feature_names(), "target"]
FEATURE_STORE_SCHEMA = (
    f"ticker STRING, bar_date DATE, {build_schema_ddl(FEATURE_VALUES)}, is_new BOOLEAN"
)


def candle_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed candles into the stored history, replacing the entire row for a matching ticker and day.

    ``outcome`` records the last merge action on a row: 'inserted', 'replaced' or, if none, 'kept'.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    table = Table(spark, f"{output_dir}/candles", CANDLE_STORE_SCHEMA, key=DAY_KEY)
    if not table.exists():
        table.replace(
            get_latest_candles(read_table(spark, data_dir, "candles")).withColumn(
                "outcome", F.lit("kept")
            )
        )
    pages, last_page_id = _get_unmerged_pages(
        read_table(spark, data_dir, "candle_pages"), table
    )
    if last_page_id is not None:
        (landed_df,) = quarantine_invalid_records(output_dir, parse_candle_pages(pages))
        existing_df = table.read().select(*DAY_KEY, F.lit("replaced").alias("outcome"))
        upserts = (
            get_latest_candles(landed_df)
            .join(existing_df, DAY_KEY, "left")
            .fillna("inserted", ["outcome"])
        )
        table.write(upserts, progress=last_page_id)
    return table.read()


def trade_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new landed trades into the stored history. Existing trades are never updated.

    Landed trades are deduplicated by ``trade_id``, keeping the first occurrence.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    table = Table(spark, f"{output_dir}/trades", f"{TRADE_SCHEMA}, origin STRING")
    if not table.exists():
        history_df = (
            read_table(spark, data_dir, "trades").select(*TRADE_COLUMNS).distinct()
        )
        table.replace(history_df.withColumn("origin", F.lit("stored")))
    pages, last_page_id = _get_unmerged_pages(
        read_table(spark, data_dir, "trade_pages"), table
    )
    if last_page_id is not None:
        (landed_df,) = quarantine_invalid_records(
            output_dir, parse_trade_pages(pages, require_id=True)
        )
        first_record = F.min_by(
            F.struct(*TRADE_COLUMNS), F.struct("page_id", "trade_no")
        ).alias("first")
        new_trades = (
            landed_df.groupBy("trade_id")
            .agg(first_record)
            .join(table.read(), "trade_id", "anti")
        )
        table.write(
            new_trades.select("first.*", F.lit("landed").alias("origin")),
            progress=last_page_id,
        )
    return table.read()


def daily_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = DEFAULT_FIRST_LOAD_END,
) -> DataFrame:
    """Build the panel table from data received before ``first_load_end``, then apply later data incrementally.

    Only the affected ticker-days are written. ``outcome`` records the last refresh action on a row:
    'inserted', 'updated' or, if none, 'kept'.
    """
    cells, arrival_log, batch_ids = _load_cells(
        spark, data_dir, resolve_output_dir(spark, output_dir), first_load_end
    )
    _refresh_cells(cells, arrival_log, batch_ids)
    return cells_to_panel(cells.read()).select(
        *DAY_KEY, "price", "volume", *SIDE_VOLUME_COLUMNS, "outcome"
    )


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = DEFAULT_FIRST_LOAD_END,
) -> DataFrame:
    """Build the feature table from data received before ``first_load_end``, then apply later data incrementally.

    A late-arriving candle affects the features of later rows and the target of the previous row, so
    affected tickers are recomputed from the stored panel and changed rows are inserted, updated
    or deleted. ``is_new`` flags rows inserted by a refresh.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    table = Table(spark, f"{output_dir}/features", FEATURE_STORE_SCHEMA, key=DAY_KEY)
    cells, arrival_log, batch_ids = _load_cells(
        spark, data_dir, output_dir, first_load_end
    )
    if table.progress() not in batch_ids:
        initial_df = build_feature_matrix(cells_to_panel(cells.read()), min_obs=0)
        table.replace(initial_df.withColumn("is_new", F.lit(False)), cells.progress())
    _refresh_cells(cells, arrival_log, batch_ids)

    feature_batch = table.progress()
    panel_batch = cells.progress()
    if feature_batch < panel_batch:
        affected_df = materialize_sized(
            cells.read()
            .filter(F.col("step") > feature_batch)
            .select("ticker")
            .distinct()
        )
        values = F.expr(f"struct({', '.join(FEATURE_VALUES)})")
        recomputed_df = build_feature_matrix(
            cells_to_panel(cells.read().join(affected_df, "ticker", "semi")), min_obs=0
        )
        existing_df = (
            table.read()
            .join(affected_df, "ticker", "semi")
            .select(*DAY_KEY, values.alias("stored"), "is_new")
        )
        changes = materialize(
            recomputed_df.select(*DAY_KEY, values.alias("fresh"))
            .join(existing_df, DAY_KEY, "full")
            .filter("fresh IS DISTINCT FROM stored")
            .drop("stored")
        )
        upserts = changes.filter("fresh IS NOT NULL").selectExpr(
            *DAY_KEY, "fresh.*", "nvl(is_new, true) AS is_new"
        )
        table.write(
            upserts, progress=panel_batch, clear=changes.filter("fresh IS NULL")
        )
    return table.read()


def _get_unmerged_pages(pages: DataFrame, table: Table) -> tuple[DataFrame, int | None]:
    """Return the pages after the table's watermark and their highest ``page_id``."""
    watermark = table.progress()
    new_pages = (
        pages if watermark is None else pages.filter(F.col("page_id") > watermark)
    )
    return new_pages, new_pages.agg(F.max("page_id")).first()[0]


def _load_cells(
    spark: SparkSession, data_dir: str, output_dir: str, end: datetime
) -> tuple[Table, ArrivalLog, range]:
    """Return the panel table, its arrival log and the planned batch IDs, running the initial load if needed.

    The table also keeps volumes for days without a candle, since the candle may arrive late.
    ``step`` is the ID of the last batch that wrote each row.
    """
    arrival_log = ArrivalLog(spark, data_dir, f"{output_dir}/panel_arrivals")
    batch_ids = arrival_log.plan(end)
    table = Table(
        spark,
        f"{output_dir}/panel",
        f"{CELL_SCHEMA}, outcome STRING, step INT",
        key=DAY_KEY,
    )
    if table.progress() not in batch_ids:
        cells = build_cells(*arrival_log.read(batch_ids[0]))
        table.replace(
            cells.withColumns({"outcome": F.lit("kept"), "step": F.lit(batch_ids[0])}),
            batch_ids[0],
        )
    return table, arrival_log, batch_ids


def _refresh_cells(table: Table, arrival_log: ArrivalLog, batch_ids: range) -> None:
    for batch_id in range(table.progress() + 1, batch_ids.stop):
        batch_df = materialize_sized(build_cells(*arrival_log.read(batch_id)))
        existing_df = (
            table.read()
            .join(batch_df, DAY_KEY, "semi")
            .withColumn("had_candle", F.isnotnull("candle_id"))
        )
        outcome = F.expr("IF(bool_or(had_candle), 'updated', 'inserted') AS outcome")
        merged_df = merge_cells(
            existing_df.unionByName(batch_df, allowMissingColumns=True),
            TICKER_DAYS,
            outcome,
        )
        table.write(merged_df.withColumn("step", F.lit(batch_id)), progress=batch_id)
