"""Load input tables by name from a folder of Parquet data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursecast.session import run_concurrently
from coursecast.sources import files
from coursecast.sources.schemas import MissingTableError, Table
from coursecast.sources.store import Store


def table_path(
    spark: SparkSession, folder: str, table: Table, extension: str = "parquet"
) -> str:
    """Resolve a table's path: the file or folder `<name>.<extension>`, falling back to `<name>`.

    If the folder is the versioned output of a job, such as an import, use its latest version.
    """
    path = f"{folder}/{table.name}.{extension}"
    if files.exists(spark, path):
        return path
    store = Store(spark, folder)
    versions = store.versions()
    path = (
        store.path(table.name, versions[-1].number)
        if versions
        else f"{folder}/{table.name}"
    )
    if files.exists(spark, path):
        return path
    raise MissingTableError(f"There is no table {table.name} in {folder}.")


def read_table(
    spark: SparkSession, path: str, table: Table, keep_undeclared: bool = False
) -> DataFrame:
    """Read Parquet data and conform it to the declared schema, preserving string ids.

    The schema is inferred from the files first, because reading with an explicit schema fills a
    missing column with nulls instead of failing.
    """
    raw_df = spark.read.parquet(path)
    return table.as_stored(raw_df).conform(raw_df, keep_undeclared)


def load_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Load one table from a folder, raising if the table or a declared column is missing."""
    return read_table(spark, table_path(spark, folder, table), table)


def load_named_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> dict[str, DataFrame]:
    """Load several tables into a dict keyed by name, listing their files concurrently."""
    load_tasks = {
        table.name: partial(load_table, spark, folder, table) for table in tables
    }
    return run_concurrently(spark, load_tasks)


def load_tables_with_extra_columns(
    spark: SparkSession, folder: str, *tables: Table
) -> dict[str, DataFrame]:
    """Like `load_named_tables`, but keep any undeclared columns after the declared ones."""

    def load(table: Table) -> DataFrame:
        return read_table(
            spark, table_path(spark, folder, table), table, keep_undeclared=True
        )

    return run_concurrently(
        spark, {table.name: partial(load, table) for table in tables}
    )


def load_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Load several tables and return them in the order given."""
    return list(load_named_tables(spark, folder, *tables).values())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model weights, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
