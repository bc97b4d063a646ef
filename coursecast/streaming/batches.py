"""Apply batches to a store exactly once, either directly or from a stream.

Each batch is committed as one labelled version of the store. An interrupted batch leaves no
committed version and is retried; a batch that is already committed is skipped.

Running totals are kept in the store rather than in Spark's state store. They accept arbitrarily
late data, so no watermark could bound that state, and as tables they can be queried at any time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min
from pyspark.sql.streaming import StreamingQuery

from coursecast.sources.files import exists, list_folder
from coursecast.sources.schemas import MissingColumnError, Table
from coursecast.sources.store import DraftVersion, Store
from coursecast.sources.workbooks import as_workbooks

# Writes one batch's changes to a draft version.
MergeFunction = Callable[[DraftVersion, DataFrame], object]

FILES_PER_BATCH = 1000
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"
GLOB_CHARACTER = re.compile(r"[][*?{}\\]")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Inbox:
    """A folder of incoming files. Each file must be fully written before it becomes visible."""

    folder: str
    files_per_batch: int = FILES_PER_BATCH
    text_ids: bool = False

    def declared(self, table: Table) -> Table:
        """Return the table's schema with the id type used by this landing zone."""
        return table.with_text_ids() if self.text_ids else table

    def rows(self, spark: SparkSession, table: Table) -> DataFrame:
        """Stream incoming Parquet files with the table's columns plus source file and row index.

        A missing column raises an error: immediately for the folder's first file, and otherwise
        when `start_stream` processes the batch that contains the file.
        """
        table = self.declared(table)
        if any(name.endswith(".parquet") for name in list_folder(spark, self.folder)):
            table.require_columns(spark.read.parquet(self.folder).columns)
        lineage = (
            f"_metadata.file_path AS {SOURCE_FILE}",
            f"_metadata.row_index AS {SOURCE_ROW}",
        )
        with_lineage = self._load(spark, "parquet", table.ddl).selectExpr("*", *lineage)
        return table.conform(with_lineage, keep_undeclared=True)

    def xlsx_files(self, spark: SparkSession) -> DataFrame:
        """Stream incoming xlsx files as workbooks with source metadata columns."""
        files = self._load(
            spark, "binaryFile", BINARY_FILE_SCHEMA, pathGlobFilter="*.xlsx"
        )
        return as_workbooks(
            files, f"_metadata.file_path AS {SOURCE_FILE}", f"0 AS {SOURCE_ROW}"
        )

    def _load(
        self, spark: SparkSession, file_format: str, schema: str, **options: str
    ) -> DataFrame:
        # By default Spark ignores files more than a week older than the newest one it has seen.
        limits = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return spark.readStream.load(
            self.folder, file_format, schema, **limits, **options
        )


def apply_batch(
    folder: str, label: str, batch_df: DataFrame, merge_fn: MergeFunction
) -> bool:
    """Merge a batch into the store in `folder`; return False if it was already committed."""
    store = Store(batch_df.sparkSession, folder)
    committed_versions = store.versions()
    if any(version.label == label for version in committed_versions):
        return False
    with store.new_version(label) as draft:
        merge_fn(draft, batch_df)
        if store.versions() != committed_versions:
            raise RuntimeError(
                f"Another job changed {folder} while {label} was being merged."
            )
    return True


def start_stream(
    stream_df: DataFrame,
    folder: str,
    merge_fn: MergeFunction,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream into the store in `folder`, resuming from its checkpoint if there is one.

    With a `trigger_interval`, such as "1 minute", the query keeps running; otherwise it stops after
    processing all available data. The checkpoint is kept inside the store, since neither is usable
    without the other.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{folder}/_checkpoint"
    if Store(spark, folder).versions() and not exists(spark, checkpoint):
        # Batch ids would restart at 0, so new rows would be skipped as already committed.
        raise FileNotFoundError(
            f"{folder} holds tables, but not the checkpoint of their stream."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if SOURCE_FILE in batch_df.columns:
            batch_df = _validate_batch_files(batch_df)
        apply_batch(folder, f"stream batch {batch_id}", batch_df, merge_fn)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _validate_batch_files(batch_df: DataFrame) -> DataFrame:
    """Check that no file in the batch is missing a column, and return each source row once.

    Spark reads a missing column as nulls, so only files with an all-null column are reopened to
    check their schema. The per-file counts collected to the driver are bounded by `files_per_batch`.
    """
    columns = batch_df.drop(SOURCE_FILE, SOURCE_ROW).columns
    file_stats = batch_df.groupBy(SOURCE_FILE).agg(
        array_min(array(*map(F.count, columns)))
    )
    min_non_null_counts = {unquote(path): count for path, count in file_stats.collect()}
    for path in (path for path, count in min_non_null_counts.items() if count == 0):
        file_df = batch_df.sparkSession.read.parquet(
            GLOB_CHARACTER.sub(r"\\\g<0>", path)
        )
        if missing := sorted(set(columns) - set(file_df.columns)):
            raise MissingColumnError(f"{path} lacks {', '.join(missing)}.")
    # Glob characters, as in "sales [2].parquet", make Spark read the batch's other files twice.
    if any(map(GLOB_CHARACTER.search, min_non_null_counts)):
        batch_df = batch_df.dropDuplicates([SOURCE_FILE, SOURCE_ROW])
    return batch_df.select(columns)
