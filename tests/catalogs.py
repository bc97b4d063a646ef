"""Small Parquet test catalogs. All names, addresses and data quality issues are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coursecast.sources import schemas

ALL_TABLES = (
    *schemas.CATALOG_TABLES,
    schemas.PROPOSALS,
    schemas.DASHBOARD_FILTERS,
    schemas.WORKBOOKS,
)
ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAN = float("nan")
HUGE_ID = 2**63 - 1
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 30)
LATE = date(2025, 12, 31)

EDGE_CASE_CATALOG = {
    "users": [
        (1, 30, "Female", "one@example.test"),
        (2, None, "male", ""),
        (2, None, "male", ""),
        (3, 124, None, None),
        (HUGE_ID, 0, "Female", " HUGE@example.test "),
    ],
    "teachers": [
        (1, "Ada", 41, "Female", "\t data\xa0\n", 8, 4.5),
        (2, "Bo", 29, None, "Design", 4, 3.0),
        (3, None, 55, "M", "ÉPÉE 'n' `co`.", 9, 5.0),
        (4, "Dee", None, "F", None, -1, NAN),
        (5, "Idle", 60, "F", "", None, None),
    ],
    "courses": [
        (1, "Joins", "Data", "Paid", "Beginner", 100.0, 15.0, 2.5),
        (2, 'Say "a,b"\\\n', "Data", "Paid", "Advanced", 300.5, 30.0, 4.5),
        (3, None, "Design", "Free", "Expert", 0.0, 45.0, NAN),
        (4, "Unsold", "Design", "Paid", "Intermediate", 300.0, None, 3.5),
        (5, "Variant", "data ", "paid", None, -1.0, 14.99, 1.0),
        (6, "Homeless", None, None, "Beginner", 50.0, 2.0, 3.0),
        (7, "Unpriced", "Unpriced", "Paid", "Beginner", NAN, 9.0, None),
        (8, "Lunge", "Épée 'n' `co`.", None, "Advanced", 1200.0, 60.0, 4.9),
        (-9, "Blank", "", "Free", "Intermediate", 20.0, 5.0, 3.4),
        (10, "Shy", "😀", "Paid", "Beginner", 10.0, 1.0, 2.0),
        (HUGE_ID, "Huge", "Ａ", "Paid", "Beginner", 80.0, 31.0, 4.0),
    ],
    "course_transactions": [
        ("X1", 1, 1, MARCH, 100.0, "Card", 2),
        ("X2", 2, 1, MARCH, 100.0, "card ", 1),
        ("X3", 1, 2, APRIL, 300.5, "", 2),
        ("X3", 1, 2, APRIL, 300.5, "", 2),
        ("X4", 99, 2, None, None, None, 1),
        ("X4", 99, 2, None, NAN, None, 1),
        ("X4", 99, 2, LATE, 250.0, "Card", 2),
        ("X5", 1, 3, APRIL, 0.0, "Card", None),
        ("X6", 2, 99, MARCH, 50.0, "Wire", 1),
        (None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
        (None, 3, 5, LATE, 40.0, "Wire", None),
        ("X7", 3, 5, LATE, -65.25, "Wire", None),
        ("", None, 5, MARCH, 5.0, "Wire", 1),
        ("X8", None, 6, MARCH, 50.0, "Card", 2),
        ("X9", 3, 7, APRIL, NAN, "Card", 99),
        ("X10", HUGE_ID, 8, APRIL, 1200.0, "Card", 3),
        ("X11", 2, -9, LATE, 20.0, "Card", 2),
        ("X12", 1, 10, LATE, 10.0, "Card", 4),
        *((f"H{n}", 1 + n % 3, HUGE_ID, MARCH, 80.0, "Card", 3) for n in range(40)),
    ],
    "proposals": [
        (1, "Data", "Beginner", 250.0, 25.0, 4.2, 8, 4.5, True),
        (2, "Data", "Beginner", 250.0, 25.0, 4.2, 8, 4.5, True),
        (3, "data", "beginner", 1000.01, 0.5, 5.5, 31, 0.0, False),
        (4, None, None, None, None, None, None, None, None),
        (5, "Unpriced", "Advanced", 1000.0, 100.0, 5.0, 30, 5.0, None),
        (6, "Design", "Intermediate", 0.0, 1.0, 1.0, 1, 1.0, False),
        (7, "Épée 'n' `co`.", "Advanced", NAN, NAN, NAN, -1, NAN, True),
        (-8, "", "Advanced", 13.99, 45.0, 2.5, 4, 3.0, True),
        (HUGE_ID, "New", "Advanced", 260.0, 30.0, 3.5, 9, 3.0, True),
    ],
    "dashboard_filters": [
        (1, "Everything", None, None, None, None, None),
        (2, "Nothing", [], None, None, None, None),
        (
            3,
            "Twice",
            ["Data", "Data", "Gone"],
            ["Beginner", "Beginner"],
            None,
            None,
            100.0,
        ),
        (4, None, ["Design", None, None], None, ["Free", None], 0.0, None),
        (5, "Upside down", None, None, None, 300.0, 100.0),
        (6, "Not a number", None, [None, "Advanced"], None, NAN, NAN),
        (7, "Look-alikes", ["any", "none", "=Data", ""], None, None, None, None),
        (8, "No type", None, None, [], None, None),
    ],
}


def write_table(path: Path, table: schemas.Table, rows: Iterable[Sequence]) -> str:
    """Write rows to one Parquet file with the table's schema."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(
    folder: Path, text_ids: bool = False, **rows: Iterable[Sequence]
) -> str:
    """Write all input tables to a folder. Tables omitted from `rows` are written empty."""
    for table in ALL_TABLES:
        table_schema = table.with_text_ids() if text_ids else table
        write_table(
            folder / f"{table.name}.parquet", table_schema, rows.get(table.name, ())
        )
    return str(folder)


def read_rows(folder: str, table: schemas.Table) -> list[tuple]:
    """Read a table's rows as tuples without using Spark."""
    arrow_table = pq.read_table(
        f"{folder}/{table.name}.parquet", columns=list(table.columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
