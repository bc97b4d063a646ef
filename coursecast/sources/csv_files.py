"""Read and write tables as directories of CSV files with headers.

All strings round-trip unchanged, except empty strings, which are read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from coursecast.sources.schemas import Table
from coursecast.sources.tables import table_path

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory in the CSV dialect that `load_csv_table` reads."""
    df.write.csv(path, emptyValue="", **DIALECT)


def load_csv_table(
    spark: SparkSession, folder: str, table: Table, multi_line: bool = True
) -> DataFrame:
    """Load a CSV table with its declared schema, allowing extra columns and any column order.

    A missing table or column, a mismatched header or a malformed value raises an error.
    Multiline parsing reads each file in a single task. If no field contains line breaks,
    pass `multi_line=False` so Spark can split large files.
    """
    path = table_path(spark, folder, table, "csv")
    options = {
        **DIALECT,
        "multiLine": multi_line,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    header = spark.read.csv(path, **options).columns
    table.require_columns(header)
    declared_schema = StructType.fromDDL(table.ddl)
    read_schema = StructType(
        [
            (
                declared_schema[name]
                if name in table.columns
                else StructField(name, StringType())
            )
            for name in header
        ]
    )
    return table.conform(spark.read.csv(path, read_schema, **options))
