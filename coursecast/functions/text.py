"""String normalization and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    format_number,
    lit,
    lower,
    when,
)

CURRENCY = "₹"

# All Unicode whitespace; U+3000 is the highest such code point. Spark's `trim` only strips spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def fold(text: Column) -> Column:
    """Lowercase text and strip leading and trailing whitespace."""
    return lower(btrim(text, lit(WHITE_SPACE)))


def format_amount(
    amount: Column, symbol: str = CURRENCY, grouping: bool = True
) -> Column:
    """Format currency with two decimals, e.g. ₹1,234.50, or ₹1234.50 without `grouping`."""
    pattern = "#,##0.00" if grouping else "0.00"
    # Sales and refunds that cancel out can leave -1e-13, which must not be shown as -0.00.
    normalized = when(F.abs(amount) < 0.005, 0.0).otherwise(amount)
    return concat(lit(symbol), call_function("format_number", normalized, lit(pattern)))


def format_count(count: Column, unit: str) -> Column:
    """A count with separators and its unit, like 12,345 students."""
    return concat(format_number(count, 0), lit(f" {unit}"))
