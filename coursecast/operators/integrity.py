"""Data quality checks for transaction log errors that distort the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coursecast.functions.numeric import total
from coursecast.operators.joins import union_all


def find_unmatched_ids(
    transactions: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find transaction foreign keys, including null, with no match in their dimension table.

    Transactions are first aggregated to one row per id, so the joins have no hot keys.
    """
    return union_all(
        transactions.groupBy(key)
        .agg(count("*").alias("row_count"), total("amount").alias("total_amount"))
        .join(dimension.select(key), key, "left_anti")
        .select(
            lit(key).alias("column_name"),
            col(key).alias("missing_id"),
            "row_count",
            "total_amount",
        )
        for key, dimension in dimensions.items()
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Find repeated transaction ids and count their distinct versions and exact duplicates."""
    column_names = [
        name if name in ("transaction_id", "amount") else f"c{i}"
        for i, name in enumerate(transactions.columns)
    ]
    versions = (
        transactions.toDF(*column_names)
        .filter("transaction_id IS NOT NULL")
        .groupBy(column_names)
        .agg(count("*").alias("copies"))
    )
    frequency = col("copies")
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            count("*").alias("version_count"),
            F.sum(frequency - 1).alias("duplicate_rows"),
            total(col("amount") * frequency).alias("total_amount"),
        )
        .filter("row_count > 1")
    )
