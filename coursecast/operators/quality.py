"""Table profiling: shapes, null counts, duplicates and distributions.

Most functions take a mapping of table name to DataFrame and return one combined report.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coursecast.functions.names import quote_identifier, with_positional_names
from coursecast.functions.numeric import count_nulls, round_even, total
from coursecast.operators.grouping import (
    GROUPS_PER_TASK,
    aggregate_high_cardinality,
    hashable_columns,
)
from coursecast.operators.joins import union_all
from coursecast.operators.ordering import (
    cumulative_distribution,
    quartile_aggregates,
    with_rank,
)
from coursecast.operators.sizing import can_broadcast, is_small, stage
from coursecast.session import run_concurrently_ordered
from coursecast.sources.tables import create_local_df

Tables = Mapping[str, DataFrame]


class _ColumnInfo(NamedTuple):
    """Column metadata. `number` is unique across tables and cheaper to group by than the names."""

    number: int
    table: str
    name: str
    kind: str


def table_shapes(tables: Tables) -> DataFrame:
    """Return the row, column and null cell counts of each table."""
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            total(count_nulls(table.columns)).alias("missing_cells"),
        )
        for name, table in tables.items()
    )


def quality_summary(tables: Tables) -> DataFrame:
    """Return `table_shapes` plus the exact duplicate row count, excluding first occurrences."""
    tasks = (
        partial(_summary, name, with_positional_names(table))
        for name, table in tables.items()
    )
    return union_all(
        run_concurrently_ordered(next(iter(tables.values())).sparkSession, *tasks)
    )


def preview(table: DataFrame, rows: int = 3) -> DataFrame:
    """Return a table's first rows, ordered by all sortable columns for reproducibility."""
    sort_columns = (
        quote_identifier(name) for name, dtype in table.dtypes if "map<" not in dtype
    )
    return table.orderBy(*map(asc_nulls_last, sort_columns)).limit(rows)


def column_profile(tables: Tables) -> DataFrame:
    """Return each column's data type, null count and percentage, and exact distinct count."""
    null_fraction = try_divide("null_count", "row_count")
    return _column_totals(tables).select(
        "table_name",
        "column_name",
        "data_type",
        col("null_count").alias("missing_count"),
        round_even(null_fraction * 100, 2).alias("missing_pct"),
        "distinct_count",
    )


def column_audit(inputs: Tables, derived: Tables) -> DataFrame:
    """Return row and null counts per column, plus distinct and duplicate row counts for `inputs`."""
    profiles = _column_totals(inputs).join(
        quality_summary(inputs).select("table_name", "duplicate_rows"), "table_name"
    )
    null_counts = union_all(
        _count_nulls(name, table) for name, table in derived.items()
    )
    return profiles.unionByName(null_counts, allowMissingColumns=True).select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        col("null_count").alias("missing_count"),
        "distinct_count",
        "duplicate_rows",
    )


def control_totals(tables: Tables) -> DataFrame:
    """Return per-column counts and sums for reconciling a load against its source."""
    return _column_totals(tables).drop("data_type")


def unpivot_numeric_columns(tables: Tables) -> DataFrame:
    """Unpivot all-numeric tables into (`column_no`, `value`) rows, casting values to double."""

    def unpivot_table(table_name: str) -> DataFrame:
        columns = [
            column for column in _list_columns(tables) if column.table == table_name
        ]
        stack_args = ", ".join(
            f"{column.number}, double({quote_identifier(column.name)})"
            for column in columns
        )
        return tables[table_name].selectExpr(
            f"stack({len(columns)}, {stack_args}) (column_no, value)"
        )

    return union_all(map(unpivot_table, tables))


def with_column_metadata(
    statistics: DataFrame, tables: Tables, *count_columns: str
) -> DataFrame:
    """Replace `column_no` with the table name, column name and data type.

    Columns with no row in `statistics` get 0 in `count_columns`.
    """
    ddl = "column_no int, table_name string, column_name string, data_type string"
    metadata = create_local_df(statistics.sparkSession, _list_columns(tables), ddl)
    return (
        metadata.join(statistics, "column_no", "left")
        .drop("column_no")
        .fillna(0, list(count_columns))
    )


def describe_numeric(tables: Tables) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    mean = col("total_sum") / col("total_copies")
    sum_of_squares = F.sum(col("copies") * F.pow(col("value") - mean, 2))
    statistics = (
        cumulative_distribution(unpivot_numeric_columns(tables), ["column_no"])
        .groupBy("column_no")
        .agg(
            F.sum("copies").alias("value_count"),
            F.max(mean).alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum("copies") - 1)).alias("std_value"),
            F.min("value").alias("min_value"),
            *quartile_aggregates(),
            F.max("value").alias("max_value"),
        )
    )
    return with_column_metadata(statistics, tables, "value_count").drop("data_type")


def value_counts(*tables: DataFrame) -> DataFrame:
    """Return the frequency of each non-null value, ranked within its column."""
    unpivoted = union_all(
        table.selectExpr(
            *(f"string(`{name}`) AS `{name}`" for name in table.columns)
        ).unpivot([], table.columns, "column_name", "column_value")
        for table in tables
    )
    counts = (
        unpivoted.filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("frequency"))
    )
    order = [desc("frequency"), "column_value"]
    return with_rank(counts, "frequency_rank", order, within=["column_name"])


def _summary(name: str, table: DataFrame) -> DataFrame:
    """Compute the `quality_summary` row for a single table."""
    occurrences = col("copies")
    if not is_small(table) and hashable_columns(table):
        duplicate_count = _find_duplicate_candidates(table).agg(total(occurrences - 1))
        return table_shapes({name: table}).withColumn(
            "duplicate_rows", duplicate_count.scalar()
        )
    return (
        table.groupBy(table.columns)
        .agg(F.count("*").alias("copies"))
        .agg(
            lit(name).alias("table_name"),
            total(occurrences).alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            total(count_nulls(table.columns) * occurrences).alias("missing_cells"),
            total(occurrences - 1).alias("duplicate_rows"),
        )
    )


def _find_duplicate_candidates(table: DataFrame) -> DataFrame:
    """Return a superset of the duplicated rows, each once with its exact count in `copies`.

    A row with a unique hash cannot be a duplicate, so hashes are shuffled first and only rows
    that share one are compared in full. Falls back to comparing all rows if the duplicate hashes
    are too large to broadcast.
    """
    row_hash = xxhash64(*hashable_columns(table))
    count_expr = F.count("*").alias("copies")
    hash_counts = aggregate_high_cardinality(
        table.select(row_hash.alias("row_hash")), ["row_hash"], count_expr
    )
    duplicate_hashes = stage(hash_counts.filter("copies > 1").select("row_hash"))
    if not can_broadcast(duplicate_hashes):
        return aggregate_high_cardinality(table, table.columns, count_expr)
    candidates = table.join(
        broadcast(duplicate_hashes), row_hash == col("row_hash"), "left_semi"
    )
    return candidates.groupBy(table.columns).agg(count_expr)


def _column_totals(tables: Tables) -> DataFrame:
    """Return per-column row, null and distinct counts, plus total length (strings) or sum (doubles)."""
    columns = _list_columns(tables)
    distinct_values = union_all(
        _count_distinct_values(
            table, [column for column in columns if column.table == name]
        )
        for name, table in tables.items()
    )
    totals = distinct_values.groupBy("column_no").agg(
        F.sum("copies").alias("row_count"),
        F.sum(when(col("is_null"), col("copies"))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
        F.sum("length").alias("text_length"),
        F.sum("amount").alias("number_sum"),
    )
    return with_column_metadata(totals, tables, *totals.columns[1:]).withColumns(
        {
            "text_length": expr("if(data_type = 'string', text_length, NULL)"),
            "number_sum": expr("if(data_type = 'double', number_sum, NULL)"),
        }
    )


def _count_distinct_values(table: DataFrame, columns: list[_ColumnInfo]) -> DataFrame:
    """Return one row per column and distinct value, in a type-independent schema.

    Each column of a large table is scanned and aggregated separately. In a shared hash table, a
    high-cardinality column such as an id would slow down the others and make them spill too.
    """
    if is_small(table) or (row_count := table.count()) <= GROUPS_PER_TASK:
        return _count_stacked_values(table, columns)
    high_cardinality = _find_high_cardinality_columns(
        table.sample(GROUPS_PER_TASK / row_count, seed=0), columns
    )

    def count_values(column: _ColumnInfo) -> DataFrame:
        values = table.selectExpr(f"{quote_identifier(column.name)} AS value")
        count_expr = F.count("*")
        if column in high_cardinality:
            counts = aggregate_high_cardinality(
                values, ["value"], count_expr.alias("copies")
            )
        else:
            counts = values.groupBy("value").agg(count_expr.alias("copies"))
        indexed_counts = counts.withColumn("column_no", lit(column.number))
        return _collapse_typed_values(indexed_counts, {column.kind: "value"})

    return union_all(
        run_concurrently_ordered(
            table.sparkSession, *(partial(count_values, c) for c in columns)
        )
    )


def _find_high_cardinality_columns(
    sample: DataFrame, columns: list[_ColumnInfo]
) -> list[_ColumnInfo]:
    """Return the columns whose estimated distinct count exceeds half the sample's row count.

    The estimate only selects the aggregation strategy; reported counts remain exact.
    """
    hashable = [column for column in columns if column.name in hashable_columns(sample)]
    estimates = (
        approx_count_distinct(xxhash64(quote_identifier(column.name)))
        for column in hashable
    )
    row_count, *distinct_counts = sample.agg(F.count("*"), *estimates).first()
    return [
        column
        for column, count in zip(hashable, distinct_counts)
        if 2 * count > row_count
    ]


def _count_stacked_values(table: DataFrame, columns: list[_ColumnInfo]) -> DataFrame:
    """Compute the `_count_distinct_values` result with a single scan and aggregation.

    Columns are unpivoted into one value column per data type. This keeps shuffled rows narrow,
    whereas multiple `count_distinct` calls in one aggregate would pad each with all other columns.
    """
    value_columns = {
        dtype: f"slot_{i}" for i, dtype in enumerate(sorted({c.kind for c in columns}))
    }
    stack_args = ", ".join(
        f"{number}, "
        + ", ".join(
            quote_identifier(name) if value_type == dtype else "NULL"
            for value_type in value_columns
        )
        for number, _, name, dtype in columns
    )
    unpivoted = table.selectExpr(f"stack({len(columns)}, {stack_args})").toDF(
        "column_no", *value_columns.values()
    )
    return _collapse_typed_values(
        unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("copies")),
        value_columns,
    )


def _collapse_typed_values(
    counts: DataFrame, value_columns: Mapping[str, str]
) -> DataFrame:
    """Replace typed values with a null flag and a frequency-weighted length and amount.

    `value_columns` maps each data type to the column that holds values of that type.
    """
    return counts.select(
        "column_no",
        "copies",
        (count_nulls(value_columns.values()) == len(value_columns)).alias("is_null"),
        expr(f"length({value_columns.get('string', 'NULL')}) * copies AS length"),
        expr(f"{value_columns.get('double', '0D')} * copies AS amount"),
    )


def _count_nulls(name: str, table: DataFrame) -> DataFrame:
    """Count the rows and nulls of each column in a single scan."""
    column_stats = (
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            count_if(isnull(quote_identifier(column))).alias("null_count"),
        )
        for column, dtype in table.dtypes
    )
    return table.select(inline(array(*column_stats)))


def _list_columns(tables: Tables) -> list[_ColumnInfo]:
    columns = (
        (name, *column) for name, table in tables.items() for column in table.dtypes
    )
    return [_ColumnInfo(number, *column) for number, column in enumerate(columns)]
