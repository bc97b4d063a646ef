"""Line-level deduplication using an exact set-similarity join in Spark SQL.

A line's tokens are its distinct lower-cased words, split on ASCII whitespace. Lines are ordered
by `doc_id` and then by line number. A line is removed if its Jaccard similarity with any earlier
line, retained or not, meets the threshold.

1. Exact duplicates are dropped, keeping the first occurrence, and tokens are sorted by ascending
   frequency across the remaining lines.
2. Each line is indexed by its prefix: enough of its rarest tokens that any two matching lines
   must share one.
3. Pairs that share a token are pruned by length, positional and bitmap filters, none of which
   produces false negatives.
4. The remaining pairs are verified by computing the Jaccard similarity of their words.

One match is enough to remove a line, so pairs are generated in rounds of increasing size, and
removed lines are not checked again. The cost is linear in the number of near duplicates of a line.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log2,
    lower,
    ltrim,
    pmod,
    posexplode,
    regexp_replace,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coursecast.llm import frames
from coursecast.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    deduplicate_by_id,
)
from coursecast.operators.joins import union_all
from coursecast.operators.sizing import input_bytes, compute_partition_count

LINE_KEY = ["doc_id", "line_no"]
OTHER_WHITESPACE = "\t\v\f\r"

# Fast path: most lines match this pattern, which is cheaper than searching for other whitespace.
PLAIN_LINE = r"\A[ -\uD7FF]*\z"

# Tokens are packed into integers that sort rarest first: frequency class in the high bits, hash in
# the low bits. Colliding words remain separate tokens, so they can add candidates but not lose any.
HASH_BITS = 32
MIN_HASH_VALUE = -(2**31)
CLASSES_PER_DOUBLING = 3
MAX_FREQUENCY_CLASS = 127

# Every task holds the frequency class table, one byte per cell (hash bucket). It is built in pages.
BYTES_PER_CELL = 512
MIN_CELLS, MAX_CELLS = 2**16, 2**26
PAGE_CELLS = 2**14

# Input size per token-counting task. Each task emits one partial count per cell it encounters.
BYTES_PER_COUNTING_TASK = 64 * 2**20

# Skew threshold: up to this frequency, all lines sharing a token can be joined in a single task.
CROWDED_COUNT = 2**14

# Number of passes for the token join. Each pass frees its shuffle data before the next starts.
JOIN_PASSES = 2

# For every this many tokens in a line, its prefix length and required prefix overlap grow by one.
TOKENS_PER_PREFIX_EXTENSION = 64

# Lines with more tokens than this use a 128-bit bitmap instead of a 64-bit one.
NARROW_BITMAP_TOKENS = 64

# Each round compares against about this many times more lines per token than the previous rounds.
ROUND_GROWTH_FACTOR = 16

# Disable dictionary encoding: the materialized tables are mostly hashes, so it would not help.
materialize = partial(frames.materialize, dictionaries=False)


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_cells: int | None = None
) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, `text`, `n_lines` and `n_removed` per document.

    Blank lines are always retained and are not counted, so null and empty texts are unchanged.
    Texts and lines may be of any length. For exact duplicates, the first occurrence is retained.
    Rows with the same ID are deduplicated, keeping the lexicographically greatest text. Rows with
    a null ID cannot be ordered, so they pass through unchanged and do not affect other rows.

    Token frequencies are counted in `rarity_cells` hash buckets, scaled to the input size by
    default. More buckets rank a large vocabulary more accurately but never change the result.
    """
    cleaned = _remove_duplicate_lines(
        docs.select("doc_id", "text"), threshold, rarity_cells
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_cells: int | None = None
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, keeping all columns and updating `n_chars` if present.

    Documents whose lines are all removed are dropped.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length = when(col("n_removed") > 0, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", length)
    retained_docs = _remove_duplicate_lines(docs, threshold, rarity_cells).filter(
        "NOT emptied"
    )
    return retained_docs.select(document.alias("document")).select("document.*")


def _remove_duplicate_lines(
    docs: DataFrame, threshold: float, rarity_cells: int | None
) -> DataFrame:
    """Return the `dedup_lines` columns, an `emptied` flag and the original row as `document`."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = deduplicate_by_id(docs)
    n_cells = rarity_cells or min(
        max(input_bytes(docs) // BYTES_PER_CELL, MIN_CELLS), MAX_CELLS
    )
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    texts = repartition_if_small(docs.select(doc_id, text).filter("doc_id IS NOT NULL"))
    retained = _get_retained_lines(
        texts, Fraction(threshold).limit_denominator(10_000), n_cells
    )
    # Shuffle first: lines are scattered, so partial aggregation would only build one-element lists.
    retained = retained.repartition("doc_id").groupBy("doc_id")
    retained = materialize(retained.agg(collect_list("line_no").alias("kept")))

    rows = docs.select(struct("*").alias("document"), doc_id)
    rows = rows.join(broadcast_if_small(retained), "doc_id", "left")
    rows = rows.withColumn("text", col("document.text").cast("string"))
    rows = rows.withColumn("lines", _split_lines("text"))
    blank_line_nos = transform(
        "lines", lambda line, line_no: when(~_has_words(line), line_no)
    )
    rows = rows.withColumn("blank", array_compact(blank_line_nos))

    retained = coalesce("kept", array())
    has_id = isnotnull("doc_id")
    output_lines = transform(
        sort_array(concat(retained, "blank")), lambda i: col("lines")[i]
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0)).cast("long")
    return rows.select(
        "document",
        "doc_id",
        when(has_id, array_join(output_lines, "\n")).otherwise(text).alias("text"),
        n_lines.alias("n_lines"),
        when(has_id, n_lines - F.size(retained)).otherwise(0).alias("n_removed"),
        (has_id & isnull("kept") & text.isNotNull() & _has_words(text)).alias(
            "emptied"
        ),
    )


def _get_retained_lines(
    texts: DataFrame, threshold: Fraction, rarity_cells: int
) -> DataFrame:
    """Return the keys of non-blank lines that match no earlier line."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    unique_lines = materialize(
        _with_prefixes(_dedup_exact_lines(lines), rarity_cells, threshold)
    )
    postings = _get_candidate_postings(unique_lines, threshold)
    duplicates = _find_duplicate_lines(
        postings, materialize(_get_lines_with_postings(texts, postings)), threshold
    )
    return unique_lines.select(LINE_KEY).join(
        broadcast_if_small(duplicates), LINE_KEY, "left_anti"
    )


def _get_lines_with_postings(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the normalised lines that have postings. Texts without any are not split again."""
    line_nos = materialize(
        postings.groupBy("doc_id").agg(collect_set("line_no").alias("posted"))
    )
    rows = texts.join(broadcast_if_small(line_nos), "doc_id")
    rows = rows.select("doc_id", "posted", _split_lines("text").alias("lines"))
    rows = rows.select("doc_id", "lines", explode("posted").alias("line_no"))
    lines = rows.withColumn("line", col("lines")[col("line_no")])
    return lines.select(*LINE_KEY, _normalised("line").alias("line"))


def _split_lines(text: str) -> Column:
    """Split a text into lines. The generator stops Spark from re-evaluating the split per use."""
    return explode(array(split(text, "\n")))


def _has_words(text: Column) -> Column:
    return ltrim(text, lit(f" \n{OTHER_WHITESPACE}")) != ""


def _normalised(line: str) -> Column:
    """Lower-case a line and replace other whitespace, which is rare, with spaces."""
    replaced = regexp_replace(line, f"[{OTHER_WHITESPACE}]", " ")
    return lower(when(col(line).rlike(PLAIN_LINE), col(line)).otherwise(replaced))


def _distinct_words(normalised_line: Column) -> Column:
    """Return the distinct words, dropping duplicates and empty strings in a single pass."""
    return array_except(split(normalised_line, " "), array(lit("")))


def _dedup_exact_lines(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each non-blank line, with the `hashes` of its distinct words."""
    hashes = transform(_distinct_words(_normalised("line")), lambda word: F.hash(word))
    hashed_lines = lines.filter(_has_words(col("line"))).select(
        xxhash64("line").alias("digest"),
        F.hash("line").alias("second_digest"),
        struct(*LINE_KEY, hashes.alias("hashes")).alias("line"),
    )
    unique_lines = hashed_lines.groupBy("digest", "second_digest").agg(
        F.min("line").alias("line")
    )
    return unique_lines.select("line.*")


def _hash_to_cell(word_hash: Column, n_cells: int) -> Column:
    return pmod(word_hash, lit(n_cells))


def _compute_frequency_classes(unique_lines: DataFrame, n_cells: int) -> Column:
    """Return an array of each cell's frequency class, computed over all distinct lines.

    The scalar subquery reuses the shuffle behind `unique_lines`, so texts are tokenised only once.
    """
    # Spark estimates an input of unknown size as huge, so it keeps its existing partitions.
    n_partitions = min(
        compute_partition_count(
            unique_lines, input_bytes(unique_lines) / BYTES_PER_COUNTING_TASK
        ),
        2**31 - 1,
    )
    all_cells = unique_lines.sparkSession.range(n_cells).selectExpr("array(int(id))")
    # Keep the explode and count adjacent so Spark fuses them into one loop without copying rows.
    lines = unique_lines.select("hashes").coalesce(n_partitions).union(all_cells)
    occurrences = lines.select(explode("hashes").alias("hashed"))
    counts = occurrences.groupBy(
        _hash_to_cell(col("hashed"), n_cells).alias("cell")
    ).count()
    freq_class = least(
        floor(log2("count") * CLASSES_PER_DOUBLING), lit(MAX_FREQUENCY_CLASS)
    )
    sorted_entries = sort_array(
        collect_list(col("cell").cast("long") * (MAX_FREQUENCY_CLASS + 1) + freq_class)
    )
    classes = transform(
        sorted_entries,
        lambda entry: (entry % (MAX_FREQUENCY_CLASS + 1)).cast("tinyint"),
    )
    pages = counts.groupBy(expr(f"cell div {PAGE_CELLS} AS page")).agg(
        classes.alias("classes")
    )
    all_classes = flatten(
        sort_array(collect_list(struct("page", "classes")))["classes"]
    )
    return pages.agg(all_classes.alias("classes")).scalar()


def _with_prefixes(
    unique_lines: DataFrame, n_cells: int, threshold: Fraction
) -> DataFrame:
    """Compute the size, prefix and bitmap of each line's token set.

    Each token toggles one of 128 bits. `bits` holds the XOR of the two 64-bit halves, and
    `upper_bits` holds the upper half for long lines.
    """

    def encode_token(word_hash: Column) -> Column:
        freq_class = col("rarity")[_hash_to_cell(word_hash, n_cells)].cast("long")
        # Arrays with non-nullable elements sort much faster.
        return coalesce(shiftleft(freq_class, HASH_BITS) + word_hash, lit(0))

    token_sets = unique_lines.withColumn(
        "rarity", _compute_frequency_classes(unique_lines, n_cells)
    )
    token_sets = token_sets.select(
        *LINE_KEY,
        "hashes",
        sort_array(transform("hashes", encode_token)).alias("tokens"),
    )

    size = F.size("hashes").cast("long")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    prefix = F.slice(
        "tokens",
        1,
        (size - min_overlap + 1 + _prefix_extension_length(size, threshold)).cast(
            "int"
        ),
    )
    # The shift uses the low six bits of the hash, and the hash's sign selects the half.
    bitmap_template = "aggregate(hashes, 0L, (bits, hashed) -> {})"
    toggle_bit = "bits ^ shiftleft(1L, hashed)"
    bits, upper_bits = (
        expr(bitmap_template.format(s))
        for s in (toggle_bit, f"if(hashed < 0, {toggle_bit}, bits)")
    )
    return token_sets.select(
        *LINE_KEY,
        size.alias("size"),
        bits.alias("bits"),
        when(size > NARROW_BITMAP_TOKENS, upper_bits).otherwise(0).alias("upper_bits"),
        prefix.alias("prefix"),
    )


def _prefix_extension_length(size: Column, threshold: Fraction) -> Column:
    """Return the number of extra prefix tokens, which is less than the overlap of any match."""
    return floor(size / max(TOKENS_PER_PREFIX_EXTENSION, math.ceil(2 / threshold)))


def _meets_threshold(
    twice_overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given a pair's overlap and total size."""
    weight = threshold.numerator + threshold.denominator
    return twice_overlap * weight >= total_size * (2 * threshold.numerator)


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Build the candidate join condition for postings aliased as `this` and `other`.

    `rest` is the number of tokens from the posting's position to the end of its sorted token set.
    """
    total_size = expr("this.size + other.size")
    min_size = least("this.size", "other.size")
    positional_bound = least("this.rest", "other.rest") + _prefix_extension_length(
        min_size, threshold
    )
    # Each differing bit implies a token that appears in only one of the two lines.
    folded_diff = expr("this.bits ^ other.bits")
    upper_diff = expr("this.upper_bits ^ other.upper_bits")
    upper_diff = when(min_size > NARROW_BITMAP_TOKENS, upper_diff).otherwise(0)
    hamming_distance = bit_count(folded_diff.bitwiseXOR(upper_diff)) + bit_count(
        upper_diff
    )
    # The first filter rejects nearly all pairs. Its bound is rounded up and uses doubles to avoid
    # overflow checks; the last filter applies the same bound exactly.
    max_diff_ratio = float((1 - threshold) / (1 + threshold)) + 1e-9
    return (
        expr("this.token = other.token")
        & (
            bit_count(folded_diff)
            <= expr("double(this.size) + other.size") * max_diff_ratio
        )
        & _meets_threshold(2 * min_size, total_size, threshold)
        & _meets_threshold(2 * positional_bound, total_size, threshold)
        & _meets_threshold(total_size - hamming_distance, total_size, threshold)
    )


def _get_candidate_postings(unique_lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the prefix postings, pruning those with no candidate match in another line.

    A semi-join prunes them without generating pairs, and both sides reuse one shuffle. It sends
    all postings of a token to a single task, so hot tokens bypass it to avoid skew.
    """

    def build_postings(lines: DataFrame) -> DataFrame:
        postings = lines.select("*", posexplode("prefix").alias("place", "token"))
        postings = postings.withColumn("rest", expr("size - place")).drop(
            "prefix", "place"
        )
        # No values are null. Mark the columns non-nullable so Spark skips per-pair null checks.
        return postings.withColumns(
            {name: coalesce(name, lit(0)) for name in postings.columns}
        )

    def prune_postings(postings: DataFrame) -> DataFrame:
        is_different_line = expr(
            "this.doc_id != other.doc_id OR this.line_no != other.line_no"
        )
        others = postings.alias("other").hint("merge")
        return postings.alias("this").join(
            others,
            _passes_candidate_filters(threshold) & is_different_line,
            "left_semi",
        )

    token = col("token")
    min_hot_class = int(math.log2(CROWDED_COUNT) * CLASSES_PER_DOUBLING)
    min_hot_token = (min_hot_class << HASH_BITS) + MIN_HASH_VALUE
    rare_postings = build_postings(unique_lines).filter(token < min_hot_token)
    pass_no = pmod(token, lit(JOIN_PASSES))
    first_pass, *later_passes = (
        prune_postings(rare_postings.filter(pass_no == n)) for n in range(JOIN_PASSES)
    )
    hot_postings = build_postings(
        unique_lines.filter(array_max("prefix") >= min_hot_token)
    ).filter(token >= min_hot_token)
    # Few postings remain and they are read repeatedly, so rebalance to avoid small files.
    return union_all(
        materialize(p.hint("rebalance"))
        for p in [first_pass.union(hot_postings), *later_passes]
    )


def _find_duplicate_lines(
    postings: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of lines that match an earlier line.

    Each line appears on the earlier side of the join in exactly one round, assigned by its hash.
    The more lines share one of its tokens, the more likely it is to be deferred to a later round.
    """
    frequent_tokens = materialize(
        postings.groupBy("token").count().filter(col("count") > ROUND_GROWTH_FACTOR)
    )
    uniform_hash = (pmod(xxhash64(*LINE_KEY), lit(2**40)) + 1) / 2**40
    assigned_round = floor(
        log(float(ROUND_GROWTH_FACTOR), F.max("count") * uniform_hash)
    ).alias("wave")
    deferred = (
        postings.join(broadcast_if_small(frequent_tokens), "token")
        .groupBy(LINE_KEY)
        .agg(assigned_round)
    )
    deferred = materialize(deferred.filter("wave > 0"))
    last_round = deferred.agg(F.max("wave")).first()[0] or 0
    deferred = broadcast_if_small(deferred)

    def find_matches(probe_postings: DataFrame, index_postings: DataFrame) -> DataFrame:
        pairs = _find_candidate_pairs(probe_postings, index_postings, threshold)
        return materialize(_verified(pairs, lines, threshold))

    duplicates = find_matches(postings, postings.join(deferred, LINE_KEY, "left_anti"))
    if not last_round:
        return duplicates
    deferred_postings = broadcast_if_small(
        materialize(postings.join(deferred, LINE_KEY))
    )
    for round_no in range(1, last_round + 1):
        unmatched = postings.join(broadcast_if_small(duplicates), LINE_KEY, "left_anti")
        duplicates = duplicates.union(
            find_matches(unmatched, deferred_postings.filter(col("wave") == round_no))
        )
    return duplicates


def _find_candidate_pairs(
    probe_postings: DataFrame, index_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (line, earlier line) pairs that pass the filters on enough prefix tokens."""
    is_later = expr(
        "this.doc_id > other.doc_id OR this.doc_id = other.doc_id AND this.line_no > other.line_no"
    )
    joined = probe_postings.alias("this").join(
        index_postings.alias("other"), _passes_candidate_filters(threshold) & is_later
    )
    pairs = joined.groupBy(
        "this.doc_id",
        "this.line_no",
        col("other.doc_id").alias("other_doc_id"),
        col("other.line_no").alias("other_line_no"),
        expr("this.size + other.size AS sizes"),
        _prefix_extension_length(least("this.size", "other.size"), threshold).alias(
            "extra"
        ),
    )
    return pairs.count().filter("count > extra")


def _verified(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the keys of the later lines in pairs whose Jaccard similarity meets the threshold.

    The semi-join short-circuits on each line's first match.
    """
    # Force a sort-merge join: near duplicates compress so well that their size on disk can
    # trigger an oversized broadcast.
    lines = lines.hint("merge")
    other_key_matches = expr(
        "other.doc_id = other_doc_id AND other.line_no = other_line_no"
    )
    candidates = (
        pairs.alias("pair").join(lines.alias("other"), other_key_matches).hint("merge")
    )
    this_key_matches = expr("this.doc_id = pair.doc_id AND this.line_no = pair.line_no")
    shared_words = array_intersect(split("this.line", " "), split("other.line", " "))
    overlap = F.size(array_remove(shared_words, "")).cast("long")
    join_condition = this_key_matches & _meets_threshold(
        2 * overlap, col("sizes"), threshold
    )
    return (
        lines.alias("this")
        .join(candidates, join_condition, "left_semi")
        .select(LINE_KEY)
    )
