"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from coursecast.functions.names import quote_identifier

# These ID columns may hold integers or string codes such as "C-17".
ENTITY_IDS = ("user_id", "teacher_id", "course_id", "proposal_id")


class MissingTableError(FileNotFoundError):
    """Raised when a table is not found at its expected path."""


class MissingColumnError(ValueError):
    """Raised when a table is missing a declared column."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name and a mapping of column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def with_text_ids(self, id_columns: Iterable[str] = ENTITY_IDS) -> Table:
        """Return a copy with the given ID columns typed as strings."""
        type_overrides = {
            column: "string" for column in id_columns if column in self.columns
        }
        return replace(self, columns={**self.columns, **type_overrides})

    def as_stored(self, df: DataFrame) -> Table:
        """Return a copy with ID columns typed as strings wherever they are strings in `df`."""
        return self.with_text_ids(
            name for name in ENTITY_IDS if (name, "string") in df.dtypes
        )

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise `MissingColumnError` if any declared column is missing from `actual_columns`."""
        missing = self.columns.keys() - set(actual_columns)
        if missing:
            raise MissingColumnError(
                f"Table {self.name} lacks {', '.join(sorted(missing))}."
            )

    def conform(self, df: DataFrame, keep_undeclared: bool = False) -> DataFrame:
        """Select and cast the declared columns in order, optionally followed by undeclared ones.

        NaN is normalized to null, so downstream code handles only one kind of missing value.
        """
        self.require_columns(df.columns)
        projections = {
            name: (f"CAST({name} AS {dtype})", dtype)
            for name, dtype in self.columns.items()
        }
        for name, dtype in df.dtypes if keep_undeclared else ():
            projections.setdefault(name, (quote_identifier(name), dtype))
        return df.selectExpr(
            *(
                (
                    f"nanvl({expr}, CAST(NULL AS {dtype})) AS {quote_identifier(name)}"
                    if dtype in ("double", "float")
                    else f"{expr} AS {quote_identifier(name)}"
                )
                for name, (expr, dtype) in projections.items()
            )
        )


USERS = Table(
    "users",
    {"user_id": "bigint", "age": "bigint", "gender": "string", "email": "string"},
)
TEACHERS = Table(
    "teachers",
    {
        "teacher_id": "bigint",
        "teacher_name": "string",
        "age": "bigint",
        "gender": "string",
        "expertise": "string",
        "years_of_experience": "bigint",
        "teacher_rating": "double",
    },
)
COURSES = Table(
    "courses",
    {
        "course_id": "bigint",
        "course_name": "string",
        "course_category": "string",
        "course_type": "string",
        "course_level": "string",
        "course_price": "double",
        "course_duration": "double",
        "course_rating": "double",
    },
)
TRANSACTIONS = Table(
    "course_transactions",
    {
        "transaction_id": "string",
        "user_id": "bigint",
        "course_id": "bigint",
        "transaction_date": "date",
        "amount": "double",
        "payment_method": "string",
        "teacher_id": "bigint",
    },
)
PROPOSALS = Table(
    "proposals",
    {
        "proposal_id": "bigint",
        "course_category": "string",
        "course_level": "string",
        "course_price": "double",
        "course_duration": "double",
        "course_rating": "double",
        "years_of_experience": "bigint",
        "teacher_rating": "double",
        "domain_match": "boolean",
    },
)
WORKBOOKS = Table(
    "workbooks",
    {
        "workbook_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)
DASHBOARD_FILTERS = Table(
    "dashboard_filters",
    {
        "filter_id": "bigint",
        "filter_name": "string",
        "course_categories": "array<string>",
        "course_levels": "array<string>",
        "course_types": "array<string>",
        "price_min": "double",
        "price_max": "double",
    },
)

CATALOG_TABLES = (USERS, TEACHERS, COURSES, TRANSACTIONS)
