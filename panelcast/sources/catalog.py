"""Schemas and readers for the input tables, stored as ``NAME.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    CANDLE_VALUE_COLUMNS,
    TRADE_VALUE_COLUMNS,
    feature_names,
    build_schema_ddl,
)
from panelcast.functions.numbers import nan_to_null
from panelcast.sources.files import StoredPath

TRADE_SCHEMA = f"trade_id BIGINT, ticker STRING, ts TIMESTAMP, taker_side STRING, {build_schema_ddl(TRADE_VALUE_COLUMNS)}"

ENSEMBLE_SCHEMA = (
    "base_score DOUBLE, nodes ARRAY<STRUCT<tree_no INT, node_no INT, feature STRING, threshold DOUBLE, "
    "missing_left BOOLEAN, left_no INT, right_no INT, leaf_value DOUBLE>>"
)

_RESPONSE_SCHEMA = "http_status INT, payload STRING, fetched_at TIMESTAMP"

SCHEMAS = {
    "trades": f"{TRADE_SCHEMA}, received_at TIMESTAMP",
    "candles": (
        f"candle_id BIGINT, ticker STRING, ts TIMESTAMP, {build_schema_ddl(CANDLE_VALUE_COLUMNS)}, received_at TIMESTAMP"
    ),
    "forecasts": (
        "forecast_id BIGINT, forecaster STRING, ticker STRING, bar_date DATE, expected_return DOUBLE, "
        "filed_at TIMESTAMP"
    ),
    "market_pages": f"page_id BIGINT, series_ticker STRING, request_cursor STRING, {_RESPONSE_SCHEMA}",
    "candle_pages": f"page_id BIGINT, series_ticker STRING, {_RESPONSE_SCHEMA}",
    "ticker_pages": f"page_id BIGINT, ticker STRING, {_RESPONSE_SCHEMA}",
    "trade_pages": f"page_id BIGINT, ticker STRING, request_cursor STRING, {_RESPONSE_SCHEMA}",
    "observations": (
        "observation_id BIGINT, model_name STRING, requested_at TIMESTAMP, "
        + build_schema_ddl(feature_names(), "STRING")
    ),
    "model_versions": (
        f"model_id BIGINT, model_name STRING, version_no INT, {ENSEMBLE_SCHEMA}, created_at TIMESTAMP"
    ),
    "model_aliases": (
        "change_id BIGINT, model_name STRING, alias_name STRING, model_id BIGINT, set_at TIMESTAMP"
    ),
    "run_requests": (
        "run_id BIGINT, series_ticker STRING, ticker STRING, window_days INT, n_lags INT, n_trials INT, "
        "val_ratio DOUBLE, min_train INT, refit_freq INT, as_of TIMESTAMP"
    ),
    "run_log": (
        "entry_id BIGINT, run_id BIGINT, series_ticker STRING, trial_no INT, entry_kind STRING, "
        "entry_name STRING, entry_text STRING, logged_at TIMESTAMP"
    ),
    "run_models": f"run_id BIGINT, n_lags INT, {ENSEMBLE_SCHEMA}, saved_at TIMESTAMP",
    "promotion_requests": "request_id BIGINT, run_id BIGINT, requested_at TIMESTAMP",
}

# Columns in which the feeds encode missing values as NaN.
_NAN_COLUMNS = {
    "trades": TRADE_VALUE_COLUMNS,
    "candles": CANDLE_VALUE_COLUMNS,
    "forecasts": ("expected_return",),
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, optional: bool = False
) -> DataFrame:
    """Read an input table, converting NaN placeholders to null. A missing ``optional`` table reads as empty."""
    path = f"{data_dir}/{table_name}.parquet"
    if optional and not StoredPath(spark, path).exists():
        return spark.createDataFrame([], SCHEMAS[table_name]).limit(0)
    return _replace_nan_with_null(
        spark.read.schema(SCHEMAS[table_name]).parquet(path), table_name
    )


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the candles and trades tables."""
    return read_table(spark, data_dir, "candles"), read_table(spark, data_dir, "trades")


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, converting NaN placeholders to null."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob; the braces form a glob, so single-file tables work too.
    return _replace_nan_with_null(
        reader.parquet(f"{data_dir}/{{{table_name}.parquet}}"), table_name
    )


def _replace_nan_with_null(df: DataFrame, table_name: str) -> DataFrame:
    return df.withColumns(
        {column: nan_to_null(column) for column in _NAN_COLUMNS.get(table_name, ())}
    )
