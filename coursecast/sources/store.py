"""Versioned output folders whose tables are committed atomically.

A run writes each table as plain Parquet to `<folder>/<table>/version=<n>`, then creates a commit
marker in `<folder>/_versions`. Readers only see committed versions, so an interrupted run is never
visible and a rerun replaces the tables without deleting anything. Concurrent writers to the same
folder are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursecast.session import run_concurrently, new_work_path
from coursecast.sources import files
from coursecast.sources.schemas import MissingTableError

VERSION = "version"

# In wide tables, repeated strings are too far apart for Spark's default codec to compress them.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"

# Parquet abandons dictionary encoding if it saves no space in the first page (20,000 rows) or the
# dictionary exceeds 1 MB. Values joined from a large lookup table repeat too rarely for that.
LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.size": 8 * 2**20,
    "parquet.page.row.count.limit": 250_000,
    "parquet.dictionary.page.size": 16 * 2**20,
}


class Version(NamedTuple):
    """A committed version. The label can identify the input batch that produced it."""

    number: int
    label: str


@dataclass(frozen=True)
class Store:
    """An output folder of versioned Parquet tables."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = files.list_folder(self.spark, f"{self.folder}/_versions/finished")
        parts = (marker.split("-", 1) for marker in markers)
        return sorted(Version(int(number), unquote(label)) for number, label in parts)

    def path(self, table: str, number: int) -> str:
        """Return the path of one version of a table."""
        return f"{self.folder}/{table}/{VERSION}={number}"

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest version of a table that every run replaces."""
        return self.read_versions(table, self.versions()[-1:], schema).drop(VERSION)

    def read_appended(
        self, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read all committed versions of an append-only table."""
        return self.read_versions(table, self.versions(), schema).drop(VERSION)

    def read_versions(
        self,
        table: str,
        versions: Sequence[Version],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given versions of a table, including the `version` partition column."""
        if not versions:
            raise MissingTableError(
                f"No finished run has written {table} to {self.folder}."
            )
        reader = self.spark.read.option("basePath", f"{self.folder}/{table}")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(
            *(self.path(table, version.number) for version in versions)
        )

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[DraftVersion]:
        """Yield a draft version and commit it only if the block exits without an error."""
        marker_dir = f"{self.folder}/_versions"
        number = 1 + max(
            map(int, files.list_folder(self.spark, f"{marker_dir}/started")), default=0
        )
        files.create_marker(self.spark, f"{marker_dir}/started/{number}")
        yield DraftVersion(self, number, self.versions())
        files.create_marker(
            self.spark, f"{marker_dir}/finished/{number}-{quote(label, safe='')}"
        )


@dataclass(frozen=True)
class DraftVersion:
    """An uncommitted version, along with the committed versions that precede it."""

    store: Store
    number: int
    earlier: Sequence[Version]

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return self.store.path(table, self.number)

    def write(
        self, table: str, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Write a table with the given Parquet `options` and read it back."""
        codec = self.store.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)
        df.write.option("compression", codec).options(**options or {}).parquet(
            self.path(table)
        )
        return self.store.spark.read.schema(df.schema).parquet(self.path(table))

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        options: Mapping[str, object] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        write_tasks = {
            name: partial(self.write, name, df, options) for name, df in tables.items()
        }
        return run_concurrently(self.store.spark, write_tasks)


def open_output_store(spark: SparkSession, folder: str | None) -> Store:
    """Open the store in `folder`, defaulting to a new store in the work folder."""
    return Store(spark, folder or new_work_path(spark, "output"))


def publish(
    spark: SparkSession, folder: str | None, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace the tables in an output folder and read them back."""
    with open_output_store(spark, folder).new_version() as draft:
        return draft.write_all(tables)
