"""Deterministic train/test splits and fold assignment.

Courses are split by a hash of their id. Unlike random sampling, this is independent of row
order, file layout and task retries, and gives the same split for both targets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5, pmod, when, xxhash64

from coursecast.operators.ordering import with_running_totals

TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(1, 5)
SEED = 42


def exact_split(
    courses: DataFrame, share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split_name`, assigning the `ceil(share * n)` courses with the lowest hashes to test.

    Only ids and hashes are sorted to find the cutoff. Each course is then compared with the
    cutoff, so the full rows are never shuffled.
    """
    id_hash = _split_hash(seed)
    ranked_df = with_running_totals(
        courses.select(id_hash.alias("draw"), "course_id"),
        {"rows": lit(1)},
        ["draw", "course_id"],
    )
    numerator, denominator = share.as_integer_ratio()
    cutoff = ranked_df.filter(
        f"running_rows = (total_rows * {numerator} + {denominator - 1}) DIV {denominator}"
    ).first()
    if cutoff is None:
        return _with_split_name(courses, lit(False))
    is_test_by_tiebreak = (id_hash == cutoff.draw) & (
        col("course_id") <= cutoff.course_id
    )
    return _with_split_name(courses, (id_hash < cutoff.draw) | is_test_by_tiebreak)


def stable_split(
    courses: DataFrame, share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split_name`, assigning approximately `share` of the courses to test by id hash alone.

    This needs no shuffle, and existing assignments stay stable as the catalog grows.
    """
    threshold = f"{int(share * 0xFFFFFFFF):08x}"
    return _with_split_name(courses, _split_hash(seed) < threshold)


def with_fold(courses: DataFrame, num_folds: int) -> DataFrame:
    """Add a zero-based `fold`: the course id (hashed if it is a string) modulo `num_folds`."""
    is_string_id = dict(courses.dtypes)["course_id"] == "string"
    numeric_id = xxhash64("course_id") if is_string_id else col("course_id")
    return courses.withColumn("fold", pmod(numeric_id, lit(num_folds)).cast("int"))


def _split_hash(seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col("course_id").cast("string")))


def _with_split_name(courses: DataFrame, is_test: Column) -> DataFrame:
    return courses.withColumn("split_name", when(is_test, TEST).otherwise(TRAIN))
