"""Output tables with atomic writes.

Each write goes to a new numbered folder, such as ``commit=00000003``, and is committed once its manifest is written
there. The manifest lists the folders that make up the table and records the writer's progress. As a result, readers
never see partial writes, progress is committed atomically with the data, and an upsert writes only the changed rows.

The latest manifest is also published as ``_current.json`` in the table root so that external readers can find the
current files. Data is never overwritten or deleted: unreferenced folders can be left to the storage retention
policy. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import math
import threading
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.ordering import add_row_number
from panelcast.operators.skew import join_lookup
from panelcast.session import materialize
from panelcast.sources.files import StoredPath

_log = logging.getLogger(__name__)

CURRENT = "_current.json"
_MANIFEST = "_manifest.json"

# Compact a bucket or an unpartitioned keyed table once it spans more folders than this. Partitions are not compacted.
MAX_DELTAS = 64

# Presets for rows_per_file: roughly a spreadsheet's row limit, or a single file per partition.
EXPORT_ROWS = 1_000_000
ONE_FILE = math.inf

LISTING_TASKS_PER_CORE = 4

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()

_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, commit INT"
)

_VERBATIM = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FORMATS = {
    # Round-trip any text through CSV, including quotes, line breaks and leading or trailing whitespace.
    "csv": (
        "csv",
        {
            **_VERBATIM,
            "header": "true",
            "escape": '"',
            "multiLine": "true",
            "timeZone": "UTC",
        },
    ),
    "json": ("json", {"ignoreNullFields": "false", "timeZone": "UTC"}),
    # Write the lines of a JSON document verbatim. Only Spark's CSV writer supports a custom file extension.
    "json_document": (
        "csv",
        {**_VERBATIM, "extension": "json", "quote": "", "escape": "", "sep": "\x01"},
    ),
}


@dataclass(frozen=True)
class Manifest:
    """Table snapshot at commit ``number``. Data ``folders`` are listed oldest first, relative to the table root."""

    number: int = 0
    progress: int | None = None
    folders: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A file-based table stored under ``path``.

    Without a ``key``, writes append. With one, writes upsert, replacing all stored rows that share a key
    with an incoming row. Key columns must be non-null but need not be unique.

    ``bucket_by`` is an integer expression derived from a row's key, such as its month. Buckets are read
    and compacted independently, so the cost of a small write does not grow with the table.

    ``sort_by`` sorts the rows in each file. By default, files are sized in bytes, which suits a few large
    partitions. For many small partitions, where file creation dominates the cost, set ``rows_per_file``
    instead; a partition's files then follow ``sort_by`` when read in filename order.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str | Column] = ()
    rows_per_file: float | None = None
    file_format: str = "parquet"
    bucket_by: Column | None = None
    _last_read: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest()[0].number > 0

    def progress(self) -> int | None:
        """Return the last committed input offset, in units defined by the writer."""
        return self._latest()[0].progress

    def write(
        self,
        rows: DataFrame,
        progress: int | None = None,
        clear: DataFrame | None = None,
    ) -> None:
        """Append or upsert ``rows``, skipping the write if its ``progress`` is already committed.

        For Parquet tables, ``clear`` holds keys whose stored rows are deleted even if ``rows`` has no replacements.
        """
        manifest, _ = self._latest()
        if (
            progress is not None
            and manifest.progress is not None
            and progress <= manifest.progress
        ):
            self._publish(manifest, CURRENT)
            return
        if self.bucket_by is not None or (self.key and not self.partition_by):
            n_folders = Counter(map(_parse_bucket, manifest.folders))
            if to_compact := [
                folder
                for folder in manifest.folders
                if n_folders[_parse_bucket(folder)] > MAX_DELTAS
            ]:
                self._commit(self._merged(to_compact), None, to_compact)
        if clear is not None:
            tombstones = clear.select(*self.key, F.lit(True).alias("_cleared"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._commit(rows, progress, ())

    def replace(self, rows: DataFrame, progress: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, progress, self._latest()[0].folders)

    def read(self, bucket_filter: DataFrame | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes, optionally pruned to the buckets of ``bucket_filter``'s rows."""
        folders = self._latest()[0].folders
        if bucket_filter is not None:
            buckets = {
                f"bucket={bucket}"
                for (bucket,) in bucket_filter.select(self.bucket_by)
                .distinct()
                .collect()
            }
            folders = [folder for folder in folders if _parse_bucket(folder) in buckets]
        # Reuse the last read: committed folders are immutable, and listing them costs one request per partition.
        if (rows := self._last_read.get(tuple(folders))) is None:
            rows = self._merged(folders)
            self._last_read.clear()
            self._last_read[tuple(folders)] = rows
        # Assign new expression IDs to avoid ambiguous columns when two reads are joined.
        return rows.toDF(*rows.columns)

    def last_write(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        manifest, _ = self._latest()
        return self._merged(
            [
                folder
                for folder in manifest.folders
                if folder.startswith(_folder(manifest.number))
            ]
        )

    def locations(self) -> DataFrame:
        """Return each partition with the ``location`` of its latest folder, relative to the table root."""
        partition_fields = [self._struct()[name] for name in self.partition_by]
        listing_schema = StructType(
            [*StructType.fromDDL(_LISTING_SCHEMA), *partition_fields]
        )
        files = self._load(self._latest()[0].folders, listing_schema, "binaryFile")
        location = F.regexp_extract("path", r".*/(commit=\d+/.*)/[^/]*$", 1)
        return files.groupBy(*self.partition_by).agg(F.max(location).alias("location"))

    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _at(self, *names: str) -> StoredPath:
        return StoredPath(self.spark, "/".join((self.path, *names)))

    def _latest(self) -> tuple[Manifest, int]:
        """Return the latest manifest and next commit number, even if a writer stopped before publishing."""
        manifest = self._manifest_in(CURRENT) or Manifest()
        commit_number = manifest.number + 1
        while self._at(_folder(commit_number)).exists():
            manifest = self._manifest_in(_folder(commit_number), _MANIFEST) or manifest
            commit_number += 1
        return manifest, commit_number

    def _manifest_in(self, *names: str) -> Manifest | None:
        try:
            return Manifest(**json.loads(self._at(*names).read_text()))
        except json.JSONDecodeError:
            return None

    def _publish(self, manifest: Manifest, *names: str) -> None:
        self._at(*names).write_text(json.dumps(asdict(manifest)))

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Merge ``folders`` on read, dropping rows that a later commit among them replaced or deleted."""
        schema = StructType(list(self._struct())).add("commit", "integer")
        if self.file_format == "parquet":
            schema = schema.add("_cleared", "boolean")
        rows = self._load(folders, schema, self.file_format)
        if self.key and (
            delta_folders := [
                folder
                for folder in folders
                if folder.split("/")[0] != folders[0].split("/")[0]
            ]
        ):
            changes = self._load(delta_folders, schema, self.file_format)
            latest_commits = changes.groupBy(*self.key).agg(
                F.max("commit").alias("_newest")
            )
            rows = join_lookup(rows, latest_commits, self.key, "left").filter(
                "_newest IS NULL OR commit = _newest"
            )
        active_rows = (
            rows.filter("_cleared IS NULL") if "_cleared" in schema.names else rows
        )
        return active_rows.select(*self._struct().names)

    def _load(
        self, folders: Sequence[str], schema: StructType, file_format: str
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return _load(self.spark, paths, file_format, schema, basePath=self.path)

    def _commit(
        self, rows: DataFrame, progress: int | None, superseded_folders: Collection[str]
    ) -> None:
        prev_manifest, commit_number = self._latest()
        folder = _folder(commit_number)
        partition_by = list(self.partition_by)
        columns = self._struct().names + (
            ["_cleared"] if "_cleared" in rows.columns else []
        )
        if self.bucket_by is not None:
            rows = rows.withColumn("bucket", self.bucket_by)
            partition_by = ["bucket", *partition_by]
            columns.append("bucket")
        if partition_by:
            rows = self._gather_partitions(rows, partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *self.sort_by)
        file_format, options = _FORMATS.get(self.file_format, (self.file_format, {}))
        writer = (
            rows.select(*columns).write.options(**options).partitionBy(*partition_by)
        )
        writer.save(f"{self.path}/{folder}", file_format)

        new_folders = [folder]
        if self.bucket_by is not None:
            new_folders = [
                f"{folder}/{name}"
                for name in sorted(self._at(folder).names())
                if name.startswith("bucket=")
            ]
        folders = (
            sorted(set(prev_manifest.folders).difference(superseded_folders))
            + new_folders
        )
        manifest = Manifest(
            commit_number,
            prev_manifest.progress if progress is None else progress,
            folders,
        )
        self._publish(manifest, folder, _MANIFEST)
        self._publish(manifest, CURRENT)
        _log.info("Wrote %s/%s", self.path, folder)

    def _gather_partitions(self, rows: DataFrame, partition_by: list[str]) -> DataFrame:
        """Repartition so that few tasks write each output partition, splitting any too large for one task."""
        if self.rows_per_file is None:
            return rows.hint("rebalance", *partition_by)
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            int(self.spark.conf.get(_SHUFFLE_PARTITIONS, "1")),
        )
        if self.rows_per_file != ONE_FILE:
            rows = materialize(rows)
            oversized_partitions = (
                rows.groupBy(*partition_by)
                .count()
                .filter(F.col("count") > self.rows_per_file)
            )
            if not oversized_partitions.isEmpty():
                ranked = add_row_number(
                    rows, partition_by, self.sort_by or rows.columns, "_place"
                )
                file_index = F.floor((F.col("_place") - 1) / self.rows_per_file)
                n_tasks += math.ceil(rows.count() / self.rows_per_file)
                return ranked.repartitionByRange(n_tasks, *partition_by, file_index)
        return rows.repartition(n_tasks, *partition_by)


def bucket_by_month(date_col: Column | str) -> Column:
    """Return a YYYYMM bucket expression, for tables where updates mostly affect recent rows."""
    return F.year(date_col) * 100 + F.month(date_col)


def bucket_by_ticker(n_buckets: int = 32) -> Column:
    """Return a ticker hash bucket expression, for reading the full history of selected tickers."""
    return F.pmod(F.xxhash64("ticker"), F.lit(n_buckets))


def read_locations(
    locations: DataFrame, output_dir: str, file_format: str, schema: str
) -> DataFrame:
    """Join each row to the records stored at its ``location``, a partition folder relative to ``output_dir``."""
    # Each commit holds the partitions of many runs, so there are few enough commits to collect to the driver.
    commits = (
        locations.select(F.regexp_extract("location", r"^.*?commit=\d+", 0))
        .distinct()
        .collect()
    )
    folders = [f"{output_dir}/{folder}" for (folder,) in commits]
    rows = _load(
        locations.sparkSession,
        folders,
        file_format,
        StructType.fromDDL(schema),
        recursiveFileLookup="true",
    )
    # The path is a URI, where "+" is literal. Escape it so url_decode does not turn it into a space.
    path = (
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        if folders
        else F.lit("")
    )
    rows_with_folder = rows.select(
        "*", F.regexp_extract(path, r".*/(commit=\d+/.*)/[^/]*$", 1).alias("_folder")
    )
    folder_lookup = locations.withColumn(
        "_folder", F.regexp_extract("location", r"commit=\d+/.*", 0)
    )
    return join_lookup(rows_with_folder, folder_lookup, ["_folder"]).drop("_folder")


def _load(
    spark: SparkSession,
    folders: list[str],
    file_format: str,
    schema: StructType,
    **options: Any,
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    file_format, format_options = _FORMATS.get(file_format, (file_format, {}))
    reader = spark.read.schema(schema).options(**format_options, **options)
    with _limit_listing_parallelism(spark):
        return reader.load(folders, file_format, mode="FAILFAST")


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap listing parallelism unless configured. Spark's default task per folder costs far more than the listing."""
    with _listing_lock:
        if is_unset := spark.conf.get(_LISTING_TASKS, None) is None:
            spark.conf.set(
                _LISTING_TASKS,
                LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_LISTING_TASKS)


def _folder(commit_number: int) -> str:
    return f"commit={commit_number:08d}"


def _parse_bucket(folder: str) -> str:
    return folder.partition("/")[2]


def overwrite_table(rows: DataFrame, path: str, **layout) -> Table:
    """Replace the contents of the table at ``path`` with ``rows``."""
    table = Table(rows.sparkSession, path, rows.schema, **layout)
    table.replace(rows)
    return table
