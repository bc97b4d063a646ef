"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, make_valid_utf8, max_by, struct

from coursecast.llm.arrays import SLICE_BYTES
from coursecast.operators.sizing import can_broadcast, input_bytes
from coursecast.session import new_work_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Up to this size, shuffling an input costs less than leaving cores idle.
SMALL_INPUT_BYTES = 64 * 2**20

# Limit memory use for large rows: Parquet only checks page size after 100 rows, Spark reads up to
# 4,096 rows of a row group at once, and writers buffer row group min/max statistics until closed.
LARGE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}


def valid_utf8_text() -> Column:
    """Cast the `text` column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, tuning batch size and partitioning for expensive per-row work."""
    limit_arrow_batch_size(docs.sparkSession)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return repartition_if_small(docs.select(doc_id, valid_utf8_text().alias("text")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `SLICE_BYTES` unless the session already has a limit configured.

    Spark's default-sized batches are copied several times off-heap. Evaluation is lazy, so the
    setting must remain in place after this call.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is small and has fewer files than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if input_bytes(rows) <= SMALL_INPUT_BYTES and len(rows.inputFiles()) < parallelism:
        return rows.repartition(parallelism)
    return rows


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the greatest `text`. All null-id rows are kept."""
    duplicate_ids = (
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    max_row = max_by(struct("*"), struct("text")).alias("chosen")
    deduped = (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_row)
        .select("chosen.*")
    )
    return materialize(deduped.union(docs.filter("doc_id IS NULL")))


def materialize(
    rows: DataFrame, large_rows: bool = False, dictionaries: bool = True
) -> DataFrame:
    """Write a DataFrame to the shared work directory and read it back to truncate its lineage.

    The output survives executor loss, so upstream shuffle cleanup is enabled for the write.
    Set `large_rows` to write and read multi-megabyte rows one at a time, regardless of partition
    size. Disable `dictionaries` for faster writes of high-cardinality values such as hashes.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "corpus")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
        options |= LARGE_ROW_OPTIONS if large_rows else {}
        rows.write.options(**options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small enough, otherwise sort-merge."""
    return broadcast(df) if can_broadcast(df) else df.hint("merge")


def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    """Add `prefix` to every column name to avoid ambiguity in self-joins."""
    return rows.toDF(*(prefix + name for name in rows.columns))


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model with its code. Each Python worker deserializes it once for all tasks."""
    payload = zlib.compress(cloudpickle.dumps(model), level=1)
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(pickle.loads, _CallOnUnpickle(zlib.decompress, payload))
    )


@dataclass(frozen=True)
class _CallOnUnpickle:
    """Wrapper that unpickles to the result of `function(argument)`."""

    function: Callable
    argument: Any

    def __reduce__(self) -> tuple:
        return self.function, (self.argument,)
