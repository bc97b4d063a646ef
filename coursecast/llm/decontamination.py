"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

1. Tokenize and case-fold the texts, then mask numbers, units and names with typed placeholders.
2. Hash sliding windows of these templates and join document windows to benchmark windows. A
   fixed-size bitmap filter drops most non-matching windows before the join.
3. Group windows with the same offset relative to an item into an alignment. Its substitutions must
   be consistent: each item value always maps to the same value, and distinct names stay distinct.
   In an inconsistent alignment, only exactly matching windows count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from coursecast.llm import arrays
from coursecast.llm.frames import (
    broadcast_if_small,
    materialize,
    prefix_columns,
    select_texts,
    valid_utf8_text,
)

# Matches a number with separators, a word or alphanumeric code such as H2O, or a unit symbol.
TOKEN = r"\p{N}+(?:[.,]\p{N}+)*|\p{L}[\p{L}\p{M}\p{N}]*|[\p{Sc}%°]"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and proportion, without the plural "s".
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year mph kph
    $ € £ ¥ ₹ cent dollar euro yen rupee % percent ° degree celsius fahrenheit
""".split()

# Pronouns that may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()

# Words that are capitalized at the start of a sentence and should not be treated as names.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given how i if in is it let of on solve suppose that the then there these they this to was
    we what when where which while who why with you
""".split()

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)

# Token kinds replaced with placeholders at each masking level. The first level finds exact copies
# regardless of token kinds, and the second does not rely on capitalization.
MASKING_LEVELS = ((), (NUMBER, UNIT), (NUMBER, UNIT, NAME, PRONOUN))

WINDOW_SCHEMA = (
    "id long, digest long, n_tokens long, place long, template long, "
    "tokens array<long>, kinds array<tinyint>"
)


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for matching documents against benchmark items.

    A document must match `min_tokens` of an item's tokens, or `min_share` of them if that is fewer.
    Items shorter than `window` are matched in full. Those that also have fewer than
    `min_item_tokens` are skipped as too short to indicate contamination. The bitmap filter uses
    `2**filter_bits` bits and does not affect results.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 5
    filter_bits: int = 26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match for each row of `docs`.

    `benchmark` has `item_id` and `text` columns. The best match has the most `matched_tokens`, with
    ties broken by the smallest `item_id`. `coverage` is the fraction of the item's tokens matched,
    and `reparameterised` flags substituted values. These four columns are null for clean documents.

    Each row is evaluated on its own full text, even if its id is null or duplicated. Null and empty
    documents are clean, and null and empty items match nothing. Items are deduplicated by text.
    """
    texts = select_texts(docs)
    matches = _find_contaminated_texts(texts, benchmark, settings)
    doc_keys = texts.select("doc_id", xxhash64("text").alias("text_digest"))
    join_condition = expr("doc_id <=> id AND text_digest = digest")
    return doc_keys.join(matches, join_condition, "left").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "matched_tokens",
        "coverage",
        "reparameterised",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    matches = _find_contaminated_texts(select_texts(docs), benchmark, settings).select(
        "id", "digest"
    )
    matches = broadcast_if_small(matches)
    same_text = xxhash64(valid_utf8_text()) == matches["digest"]
    return docs.join(
        matches, docs["doc_id"].eqNullSafe(matches["id"]) & same_text, "left_anti"
    )


def _find_contaminated_texts(
    texts: DataFrame, benchmark: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return one row per contaminated document, keyed by `id` and text `digest`."""
    items = benchmark.groupBy(valid_utf8_text().alias("text")).agg(
        F.min("item_id").cast("long")
    )
    items = items.toDF("text", "id").withColumn("digest", xxhash64("text"))
    items = materialize(
        items.mapInArrow(
            partial(_extract_item_windows, settings=settings), WINDOW_SCHEMA
        )
    )
    widths = [row[0] for row in items.select(size("tokens")).distinct().collect()]
    bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(items, settings.filter_bits)
    )

    texts = texts.selectExpr("doc_id AS id", "xxhash64(text) AS digest", "text")
    windows = texts.mapInArrow(
        partial(_extract_candidate_windows, widths=widths, known=bitmap), WINDOW_SCHEMA
    )
    items = broadcast_if_small(prefix_columns(items, "item_"))
    matches = _aggregate_item_matches(
        windows.join(items, col("template") == col("item_template"))
    )

    threshold = least(
        lit(settings.min_tokens), col("item_n_tokens") * settings.min_share
    )
    ranked_match = struct(
        (-col("matched_tokens")).alias("order"),
        "item_id",
        "matched_tokens",
        (col("matched_tokens") / col("item_n_tokens")).alias("coverage"),
        "reparameterised",
    )
    flagged = matches.filter(col("matched_tokens") >= threshold).groupBy("id", "digest")
    flagged = flagged.agg(
        count("*").alias("n_items"), F.min(ranked_match).alias("best")
    )
    return materialize(flagged.select("id", "digest", "n_items", "best.*"))


def _aggregate_item_matches(window_matches: DataFrame) -> DataFrame:
    """Count the item tokens covered by consistent or exact matches, per document and item.

    The size of every collected set is bounded by the item's length.
    """
    group_keys = ["id", "digest", "item_id", "item_digest", "item_n_tokens"]
    token_pairs = window_matches.select(
        *group_keys,
        "item_place",
        (col("place") - col("item_place")).alias("offset"),
        (col("tokens") == col("item_tokens")).alias("verbatim"),
        posexplode(arrays_zip("item_kinds", "item_tokens", "tokens")).alias(
            "step", "slot"
        ),
    )
    kind = col("slot.item_kinds")
    old = col("slot.item_tokens")
    new = col("slot.tokens")
    position = col("item_place") + col("step")

    def count_distinct(kinds: list[int], *values: Column) -> Column:
        return size(collect_set(when(kind.isin(kinds), xxhash64(*values))))

    checked_kinds = [NUMBER, UNIT, NAME]
    unique_mapping = count_distinct(checked_kinds, old, new) == count_distinct(
        checked_kinds, old
    )
    no_name_collisions = count_distinct([NAME], old, new) == count_distinct([NAME], new)
    is_consistent = unique_mapping & no_name_collisions
    exact_positions = collect_set(when(col("verbatim"), position))
    alignments = token_pairs.groupBy(*group_keys, "offset").agg(
        when(is_consistent, collect_set(position))
        .otherwise(exact_positions)
        .alias("places"),
        (is_consistent & ~bool_and("verbatim")).alias("changed"),
    )
    matched_tokens = alignments.select(
        *group_keys, "changed", explode("places").alias("place")
    )
    return matched_tokens.groupBy(group_keys).agg(
        size(collect_set("place")).cast("long").alias("matched_tokens"),
        bool_or("changed").alias("reparameterised"),
    )


def _build_bitmap_filter(windows: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit words with a bit set for each benchmark template hash."""
    bitmap = np.zeros(2 ** max(0, filter_bits - 6), np.int64)
    bitmasks = windows.groupBy(
        expr(f"shiftright(template, 6) & {len(bitmap) - 1} AS word")
    )
    bitmasks = bitmasks.agg(
        expr("bit_or(shiftleft(1L, int(template & 63))) AS marks")
    ).toArrow()
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["marks"].to_numpy()
    return bitmap


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], settings: TemplateSettings
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        templates = _TemplateTokens(batch)
        item_widths = np.minimum(templates.lengths, settings.window)[templates.owners]
        for width in range(
            min(settings.min_item_tokens, settings.window), settings.window + 1
        ):
            for ends, hashes in templates.windows(width):
                mask = item_widths[ends] == width
                yield from templates.rows(ends[mask], hashes[mask], width)


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], widths: list[int], known: Broadcast
) -> Iterator[pa.RecordBatch]:
    bitmap = known.value
    for batch in arrays.split_batches(batches):
        templates = _TemplateTokens(batch)
        for width in widths:
            for ends, hashes in templates.windows(width):
                mask = (
                    bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)
                ) & 1 == 1
                yield from templates.rows(ends[mask], hashes[mask], width)


class _TemplateTokens:
    """Hashed tokens for a batch of texts, each tagged with its placeholder kind."""

    ROWS_PER_BATCH = 2**16

    def __init__(self, batch: pa.RecordBatch) -> None:
        words = arrays.EncodedWords.of(batch["text"]).matches(TOKEN)
        folded = pc.replace_substring(
            pc.utf8_lower(pc.utf8_upper(words.vocabulary)), "ß", "ss"
        )
        singular = pc.if_else(
            pc.ends_with(folded, "s"), pc.utf8_slice_codeunits(folded, 0, -1), folded
        )

        def is_in(tokens: pa.Array, values: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(tokens, pa.array(values)))

        folded = pc.if_else(is_in(singular, UNITS), singular, folded)
        is_numeric = np.asarray(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(folded, 0, 1))
        )
        kind_masks = {
            NUMBER: is_numeric | is_in(folded, NUMBER_WORDS),
            UNIT: is_in(folded, UNITS),
            PRONOUN: is_in(folded, PRONOUNS),
            NAME: np.asarray(pc.utf8_is_title(words.vocabulary))
            & ~is_in(folded, SENTENCE_STARTERS),
        }
        kinds = np.select(list(kind_masks.values()), list(kind_masks), LITERAL).astype(
            np.int8
        )
        self.batch, self.kinds = batch, kinds[words.codes]
        self.tokens = arrays.string_hashes(folded)[words.codes]
        self.lengths = words.lengths
        self.owners = words.owners
        self.positions = words.positions

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window end indices and hashes for each masking level.

        Windows unchanged from the previous level are skipped. More than a third of a window's
        tokens must be unmasked; otherwise any list of numbers would match any other.
        """
        prev_hashes = None
        for masked_kinds in MASKING_LEVELS:
            is_masked = np.isin(self.kinds, masked_kinds, kind="sort")
            canonical = np.where(is_masked, self.kinds.astype(np.uint64), self.tokens)
            hashes = arrays.window_hashes(canonical, width).view(np.int64)
            literal_counts = np.cumsum(~is_masked, dtype=np.int32)
            literal_counts[width:] = literal_counts[width:] - literal_counts[:-width]
            valid = (self.positions >= width - 1) & (3 * literal_counts > width)
            ends = np.flatnonzero(
                valid if prev_hashes is None else valid & (hashes != prev_hashes)
            )
            yield ends, hashes[ends]
            prev_hashes = hashes

    def rows(
        self, ends: np.ndarray, hashes: np.ndarray, width: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the windows ending at the given token indices as `WINDOW_SCHEMA` batches."""
        for start in range(0, len(ends), self.ROWS_PER_BATCH):
            chunk = slice(start, start + self.ROWS_PER_BATCH)
            row_idx = self.owners[ends[chunk]]
            token_idx = ends[chunk, None] + np.arange(1 - width, 1)
            yield pa.record_batch(
                {
                    "id": self.batch["id"].take(row_idx),
                    "digest": self.batch["digest"].take(row_idx),
                    "n_tokens": self.lengths[row_idx],
                    "place": self.positions[token_idx[:, 0]],
                    "template": hashes[chunk],
                    "tokens": arrays.matrix_to_list_array(
                        self.tokens[token_idx].view(np.int64)
                    ),
                    "kinds": arrays.matrix_to_list_array(self.kinds[token_idx]),
                }
            )
