"""Ranks, running totals and exact quantiles that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
)

from coursecast.operators.sizing import is_small, stage, stage_if_large

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum `running_<name>` and a group sum `total_<name>` per measure.

    Sums are partitioned by the `within` columns, which must not be null. `order_by` must have no
    ties within a group. Large inputs are range-partitioned in that order; each partition is
    summed by its own task and then offset by the total of the preceding partitions.
    """
    df = stage_if_large(df)
    if is_small(df):
        return df.withColumns(
            {
                **_running_total_columns(measures, within, order_by, "running"),
                **_group_total_columns(measures, within),
            }
        )

    keys = [*within, "range_no"]
    # Range boundaries are resampled on each execution, so stage the result to keep them stable.
    partitioned = stage(
        df.repartitionByRange(*within, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    subtotals = {name: col(f"range_{name}") for name in measures}
    offsets = (
        partitioned.groupBy(keys)
        .agg(
            *(
                F.sum(measure).alias(f"range_{name}")
                for name, measure in measures.items()
            )
        )
        .withColumns(_running_total_columns(subtotals, within, ["range_no"], "through"))
        .withColumns(_group_total_columns(subtotals, within))
    )
    partial_sums = partitioned.withColumns(
        _running_total_columns(measures, keys, order_by, "local")
    ).join(offsets, keys)
    return partial_sums.select(
        *df.columns,
        *(
            expr(f"through_{n} - range_{n} + local_{n} AS running_{n}")
            for n in measures
        ),
        *(f"total_{name}" for name in measures),
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must have no ties."""
    ranked = with_running_totals(df, {"rows": lit(1)}, order_by, within)
    return ranked.select(*df.columns, col("running_rows").cast("int").alias(rank_col))


def cumulative_distribution(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Aggregate the `value` column to one row per group and distinct non-null value.

    `copies` is the value's frequency, `running_copies` its cumulative frequency, `total_copies`
    the group's non-null value count and `total_sum` the sum of the group's values.
    """
    grouped = df.filter("value IS NOT NULL").groupBy(*within, "value")
    measures = {"copies": col("copies"), "sum": expr("double(value) * copies")}
    return with_running_totals(
        grouped.agg(count("*").alias("copies")), measures, ["value"], within
    )


def quantile(probability: float) -> Column:
    """Return an exact, linearly interpolated quantile aggregate over `cumulative_distribution`.

    Spark's `percentile` would hold all distinct values of a group in one task's memory.
    """
    position = (col("total_copies") - 1) * probability
    value = col("value")
    cumulative_count = col("running_copies")
    lower = F.min(when(cumulative_count > floor(position), value))
    upper = F.min(when(cumulative_count > ceil(position), value))
    return lower + F.max(position % 1) * (upper - lower)


def quartile_aggregates() -> list[Column]:
    """Return the `q1`, `median` and `q3` aggregates over `cumulative_distribution`."""
    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]


def _running_total_columns(
    measures: Mapping[str, Column],
    within: Sequence[str],
    order_by: Sequence[Column | str],
    prefix: str,
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {
        f"{prefix}_{name}": F.sum(measure).over(window)
        for name, measure in measures.items()
    }


def _group_total_columns(
    measures: Mapping[str, Column], within: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*within)
    return {
        f"total_{name}": F.sum(measure).over(window)
        for name, measure in measures.items()
    }
