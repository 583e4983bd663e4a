"""Track which candle and trade files have been ingested into a table, and in which load step."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.times import timestamp_lit
from panelcast.session import materialize_sized
from panelcast.sources.catalog import read_history
from panelcast.sources.tables import Table

_SCHEMA = "step INT, file STRING, received_from TIMESTAMP, received_before TIMESTAMP"


@dataclass(frozen=True)
class ArrivalLog:
    """Write-ahead log of the landed files in each load step, so a restart replays the step exactly.

    Files are identified by name and size. Row timestamps cannot be used to detect new files, because a
    redelivered trade keeps its original ``received_at``.
    """

    spark: SparkSession
    data_dir: str
    path: str

    @property
    def _table(self) -> Table:
        return Table(self.spark, self.path, _SCHEMA)

    def plan(self, initial_load_end: datetime) -> range:
        """Record a step for newly landed files, and return all steps starting from the initial load.

        The initial load covers rows received before ``initial_load_end``; the next step covers the rest of those files.
        If a recorded file was modified or deleted, its rows cannot be retracted, so a full reload is planned.
        """
        table, (candles, trades) = self._table, read_history(self.spark, self.data_dir)
        last_step = table.progress() or 0
        landed_files = (
            candles.select(_file_id("candles"))
            .union(trades.select(_file_id("trades")))
            .distinct()
        )
        if last_step:
            landed_files = materialize_sized(landed_files)
            recorded_files = table.read()
            first_step = recorded_files.agg(F.min("step")).first()[0]
            if (
                first_step
                and recorded_files.join(landed_files, "file", "anti").isEmpty()
            ):
                if not (
                    new_files := landed_files.join(recorded_files, "file", "anti")
                ).isEmpty():
                    last_step += 1
                    table.write(
                        new_files.select(
                            "file", F.inline(F.array(_step_struct(last_step)))
                        ),
                        last_step,
                    )
                return range(first_step, last_step + 1)
        steps = F.array(
            _step_struct(last_step + 1, before=initial_load_end),
            _step_struct(last_step + 2, since=initial_load_end),
        )
        table.replace(landed_files.select("file", F.inline(steps)), last_step + 2)
        return range(last_step + 1, last_step + 3)

    def read(self, step: int) -> tuple[DataFrame, DataFrame]:
        """Read the candles and trades for one step, scanning only that step's files."""
        # Collecting the file names is safe: Spark already lists at least as many to read the tables.
        agg_exprs = (
            F.collect_list("file"),
            F.max("received_from"),
            F.max("received_before"),
        )
        step_entries = self._table.read().filter(F.col("step") == step)
        files, since, before = step_entries.agg(
            agg_exprs[0], *map(F.unix_micros, agg_exprs[1:])
        ).first()
        time_filter = (
            F.lit(True)
            if since is None
            else F.col("received_at") >= F.timestamp_micros(F.lit(since))
        )
        if before is not None:
            time_filter &= F.col("received_at") < F.timestamp_micros(F.lit(before))
        candles, trades = (
            df.filter(time_filter) for df in read_history(self.spark, self.data_dir)
        )
        return candles.filter(_file_id("candles").isin(files)), trades.filter(
            _file_id("trades").isin(files)
        )


def _file_id(table_name: str) -> Column:
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"^.*/{table_name}\.parquet", table_name
    )
    return F.concat_ws(" ", relative_path, "_metadata.file_size").alias("file")


def _step_struct(
    step: int, since: datetime | None = None, before: datetime | None = None
) -> Column:
    bounds = {"received_from": since, "received_before": before}
    bound_cols = (
        (timestamp_lit(ts) if ts else F.lit(None).cast("timestamp")).alias(name)
        for name, ts in bounds.items()
    )
    return F.struct(F.lit(step).alias("step"), *bound_cols)
