"""Persistent state for deduplicating rows across batches.

Each batch stores its new rows. Compaction is tiered: every fourth batch compacts the last four,
every sixteenth the last sixteen, and so on. Over a thousand batches, a read scans at most 15
folders and a row is rewritten up to four times. Rows are sorted by a clustering column, which lets
Parquet skip row groups that cannot match a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, xxhash64

from coursecast.operators.joins import find_new_rows
from coursecast.sources.store import DraftVersion

# Part of the storage format: existing stores must be read with the value they were written with.
MERGE_FACTOR = 4

# Above this many distinct clustering values, filter by min/max range instead of an IN list.
MAX_LISTED_VALUES = 500

ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class DeduplicationState:
    """All distinct rows seen so far, clustered by one column. Call `add` once in every version."""

    name: str
    clustered_by: str

    def add(self, draft: DraftVersion, df: DataFrame) -> DataFrame:
        """Store and return the batch's distinct rows that were not seen in any earlier batch."""
        new_rows = self._write(
            draft, self.name, find_new_rows(df, self.within_reach(draft, df))
        )
        batch_number = len(draft.earlier) + 1
        if _num_batches_covered(batch_number) > 1:
            existing = self._read(
                draft,
                self._paths(
                    draft, after=batch_number - _num_batches_covered(batch_number)
                ),
                df,
            )
            # Salt with a row hash so that a skewed key can span several range partitions.
            range_keys = self.clustered_by, xxhash64(*df.columns)
            self._write(
                draft,
                self._merged_name,
                existing.union(new_rows).repartitionByRange(*range_keys),
            )
        return new_rows

    def within_reach(self, draft: DraftVersion, df: DataFrame) -> DataFrame:
        """Return the stored rows that could match the batch, pruned by the clustering column."""
        if not draft.earlier:
            return df.filter("false")
        return self._read(draft, self._paths(draft), df).filter(self._touched_by(df))

    @property
    def _merged_name(self) -> str:
        return f"{self.name}_merged"

    def _paths(self, draft: DraftVersion, after: int = 0) -> list[str]:
        """Return the fewest paths that cover all earlier batches except the first `after`."""
        paths, batch_number = [], len(draft.earlier)
        while batch_number > after:
            table = (
                self._merged_name
                if _num_batches_covered(batch_number) > 1
                else self.name
            )
            paths.append(
                draft.store.path(table, draft.earlier[batch_number - 1].number)
            )
            batch_number -= _num_batches_covered(batch_number)
        return paths

    def _touched_by(self, df: DataFrame) -> Column:
        key = col(self.clustered_by)
        values = [
            value for (value,) in df.select(key).distinct().take(MAX_LISTED_VALUES + 1)
        ]
        if len(values) <= MAX_LISTED_VALUES:
            predicate = key.isin([v for v in values if v is not None])
            has_null = None in values
        else:
            low, high, has_null = df.agg(
                F.min(key), F.max(key), bool_or(key.isNull())
            ).first()
            predicate = key.between(low, high)
        return predicate | key.isNull() if has_null else predicate

    def _write(self, draft: DraftVersion, table: str, df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions(self.clustered_by)
        return draft.write(table, sorted_df, {"parquet.block.size": ROW_GROUP_BYTES})

    @staticmethod
    def _read(
        draft: DraftVersion, paths: Sequence[str], schema_df: DataFrame
    ) -> DataFrame:
        return draft.store.spark.read.schema(schema_df.schema).parquet(*paths)


def _num_batches_covered(batch_number: int) -> int:
    """Return how many batches are covered by the folder for `batch_number` (1-based)."""
    return (
        1
        if batch_number % MERGE_FACTOR
        else MERGE_FACTOR * _num_batches_covered(batch_number // MERGE_FACTOR)
    )
