"""Stored tables that are upserted by key on every batch.

A version stores only the changed rows, so write volume is proportional to batch size. Every
`SNAPSHOT_INTERVAL`-th version is a full snapshot, which bounds how many versions a reader merges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from coursecast.operators.sizing import cached
from coursecast.sources.store import VERSION, DraftVersion, Store, Version

# Part of the storage format: existing stores must be read with the value they were written with.
SNAPSHOT_INTERVAL = 8


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Every version of its store must update it exactly once."""

    name: str
    keys: tuple[str, ...]

    def read(self, store: Store) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(
            store.read_versions(self.name, _versions_since_snapshot(store.versions()))
        )

    def upsert(self, draft: DraftVersion, changes: DataFrame) -> DataFrame:
        """Insert or replace rows by key. Return the rows written, including all changed rows."""
        if draft.earlier and len(draft.earlier) % SNAPSHOT_INTERVAL == 0:
            versioned_changes = changes.withColumn(VERSION, lit(draft.number))
            changes = self._newest(
                self._history(draft, changes).unionByName(versioned_changes)
            )
        return draft.write(self.name, changes)

    def add(
        self, draft: DraftVersion, deltas: DataFrame, scope: Sequence[str] = ()
    ) -> DataFrame:
        """Increment the stored totals for each key by `deltas` and return the rows written.

        The result includes every row that matches `deltas` on the `scope` columns, which default
        to all key columns. Scope columns must not be null.
        """
        if not draft.earlier:
            return self.upsert(draft, deltas)
        scope = list(scope or self.keys)
        sums = (
            F.sum(name).alias(name) for name in deltas.columns if name not in self.keys
        )
        with cached(deltas):
            matched = self._history(draft, deltas).join(
                deltas.select(scope), scope, "left_semi"
            )
            merged = (
                self._newest(matched).unionByName(deltas).groupBy(*self.keys).agg(*sums)
            )
            return self.upsert(draft, merged)

    def _history(self, draft: DraftVersion, schema_df: DataFrame) -> DataFrame:
        return draft.store.read_versions(
            self.name, _versions_since_snapshot(draft.earlier), schema_df.schema
        )

    def _newest(self, history: DataFrame) -> DataFrame:
        value_columns = (
            name for name in history.columns if name not in (*self.keys, VERSION)
        )
        return history.groupBy(*self.keys).agg(
            *(max_by(name, VERSION).alias(name) for name in value_columns)
        )


def _versions_since_snapshot(versions: Sequence[Version]) -> Sequence[Version]:
    return versions[(len(versions) - 1) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL :]
