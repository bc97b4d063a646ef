"""Helpers for handling arbitrary column names from source files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_positional_names(table: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1, etc. so that they need no quoting."""
    return table.toDF(*(f"c{index}" for index in range(len(table.columns))))
