"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coursecast.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    blank block bucket cell count digest document draw emptied features id ids kept label line
    line_no lines n_lines n_tokens ngrams path posting probability rank root rule score size token
""".split()

LONG_TEXT = " ".join(f"long{number % 50_021}" for number in range(120_000))

# Covers null, duplicate and min/max bigint ids, and null, empty, blank and very long texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\v\f "),
    (903, "Ünïcode\xa0ẞ İ 😀 日本語\x00 text"),
    (904, "a row that comes twice in all"),
    (904, "a row that comes twice in all"),
    (None, "a row that has no id"),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocab_size
        )
    return words
