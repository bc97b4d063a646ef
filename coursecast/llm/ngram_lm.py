"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) using table joins.

    count:  explode n-grams -> group by n-gram -> count tables, partitioned by hash
    score:  explode n-grams -> join the count tables -> back off -> sum per document

There is one n-gram per word and order, so one Spark row per n-gram would shuffle many times the
corpus size. Instead, documents are grouped into blocks of a few megabytes, and each row (a cell)
holds the distinct n-grams of one (block, hash bucket) pair. A frequent n-gram is therefore
shuffled only once per block. Tasks stream these rows and keep only one count table bucket or one
block in memory at a time.

Text is lowercased and split on ASCII whitespace. N-grams are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    expr,
    lit,
    monotonically_increasing_id,
)

from coursecast.llm import arrays
from coursecast.llm.frames import materialize, select_texts
from coursecast.operators.joins import union_all
from coursecast.operators.sizing import shuffle_partitions

NGRAMS_PER_BUCKET = 500_000
BUCKETS_PER_TASK = 4

BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary"
)

# `ngrams` and `counts` are packed 64-bit integers. `block` is null in count table rows.
CELL_SPARK_SCHEMA = "bucket long, block long, ngrams binary, counts binary"
CELL_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "ngrams": pa.binary(),
        "counts": pa.binary(),
    }
)

# The joined counts for a block's n-grams in one bucket, packed into `width` bytes each.
JOINED_SCHEMA = "bucket long, block long, width long, counts binary"


@dataclass(frozen=True)
class NgramCounts:
    """An n-gram language model: one count table per order, each with one row per hash bucket."""

    tables: list[DataFrame]
    buckets: int
    n_words: int


def count_ngrams(docs_df: DataFrame, order: int = 3) -> NgramCounts:
    """Count n-grams of up to `order` words. N-grams never span rows; duplicate rows all count."""
    return _build_count_tables(_build_blocks(docs_df), order, min_count=1)


def score_documents(
    docs_df: DataFrame, model: NgramCounts, backoff: float = 0.4
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_backoffs`, `log10_score` and `perplexity` for each row.

    A word's score is the count of the longest known n-gram ending in that word, divided by the
    count of its context and multiplied by `backoff` for each context word dropped. The context
    count of a unigram is the total word count. An out-of-vocabulary word backs off once more, to
    1 / (total word count + 1). `log10_score` is summed over the full text, without truncation.

    Null and blank texts have no words, a score of 0 and a null perplexity. Document IDs are
    passed through, so null or duplicate IDs do not affect the result.
    """
    return _score_blocks(_build_blocks(docs_df), model, backoff, leave_out=False)


def score_leave_one_out(
    docs_df: DataFrame, order: int = 3, backoff: float = 0.4
) -> DataFrame:
    """Score each row as in `score_documents`, using the n-gram counts of all other rows.

    Each row's own counts are subtracted, since all of its n-grams would otherwise match.
    N-grams that occur only once then always have a count of zero, so they are not stored.
    """
    blocks_df = _build_blocks(docs_df)
    return _score_blocks(
        blocks_df,
        _build_count_tables(blocks_df, order, min_count=2),
        backoff,
        leave_out=True,
    )


def _build_blocks(docs_df: DataFrame) -> DataFrame:
    """Dictionary-encode documents into blocks, materialized to keep the block IDs stable."""
    blocks_df = select_texts(docs_df).mapInArrow(_encode_blocks, BLOCK_SCHEMA)
    return materialize(
        blocks_df.withColumn("block", monotonically_increasing_id()), large_rows=True
    )


def _build_count_tables(
    blocks_df: DataFrame, order: int, min_count: int
) -> NgramCounts:
    if order < 1:
        raise ValueError("The order must be at least 1.")
    n_words = blocks_df.select(F.explode("lengths")).agg(F.sum("col")).first()[0] or 0
    buckets = max(
        BUCKETS_PER_TASK * shuffle_partitions(blocks_df), n_words // NGRAMS_PER_BUCKET
    )
    sum_counts = partial(_sum_bucket_counts, min_count=min_count)
    tables = []
    for n in range(1, order + 1):
        cells_df = _partition_by_bucket(
            _explode_ngrams(blocks_df, n, buckets, with_counts=True), buckets
        )
        tables.append(
            materialize(
                cells_df.mapInArrow(sum_counts, CELL_SPARK_SCHEMA), large_rows=True
            )
        )
    return NgramCounts(tables, buckets, n_words)


def _score_blocks(
    blocks_df: DataFrame, model: NgramCounts, backoff: float, leave_out: bool
) -> DataFrame:
    joined_dfs = []
    # The highest order has the largest shuffle, so run it first, while storage use is lowest.
    for n, counts_df in reversed(list(enumerate(model.tables, 1))):
        cells_df = _explode_ngrams(blocks_df, n, model.buckets, with_counts=False)
        joined_df = _partition_by_bucket(
            counts_df.union(cells_df), model.buckets
        ).mapInArrow(_join_bucket_counts, JOINED_SCHEMA)
        joined_dfs.append(materialize(joined_df.withColumn("n", lit(n))))

    n_partitions = max(shuffle_partitions(blocks_df), blocks_df.count())
    grouped_blocks, grouped_counts = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks_df, union_all(joined_dfs))
    )
    scorer = _BackoffScorer(len(model.tables), model.n_words, backoff, leave_out)
    scores_df = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        lambda block, joined_counts: scorer.sum_per_document(block, joined_counts),
        "doc_id long, n_words long, n_backoffs long, log10_score double",
    )
    return scores_df.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _explode_ngrams(
    blocks_df: DataFrame, n: int, buckets: int, with_counts: bool
) -> DataFrame:
    explode = partial(
        _explode_ngram_batches, n=n, buckets=buckets, with_counts=with_counts
    )
    return blocks_df.drop("doc_ids").mapInArrow(explode, CELL_SPARK_SCHEMA)


def _partition_by_bucket(cells_df: DataFrame, buckets: int) -> DataFrame:
    """Repartition and sort by bucket, placing each bucket's count table row first."""
    cells_df = cells_df.repartition(buckets // BUCKETS_PER_TASK, "bucket")
    return cells_df.sortWithinPartitions("bucket", asc_nulls_first("block"))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.EncodedWords.of(pc.utf8_lower(batch["text"]))
        list_offsets = np.array([0, len(batch)])
        # The high bytes of the codes are mostly zero and compress well when stored contiguously.
        byte_planes = words.codes.view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "doc_ids": arrays.list_array(list_offsets, batch["doc_id"]),
                "lengths": arrays.list_array(list_offsets, words.lengths),
                "vocabulary": [arrays.string_hashes(words.vocabulary).tobytes()],
                "codes": [byte_planes.tobytes()],
            }
        )


def _decode_block(
    blocks: pa.RecordBatch | pa.Table, row_idx: int
) -> tuple[arrays.EncodedWords, np.ndarray]:
    """Return the encoded words of one block and the hash of each word."""
    vocabulary = np.frombuffer(blocks["vocabulary"][row_idx].as_py(), np.uint64)
    byte_planes = np.frombuffer(blocks["codes"][row_idx].as_py(), np.uint8).reshape(
        4, -1
    )
    codes = np.stack(byte_planes, axis=1).ravel().view(np.int32)
    doc_offsets = arrays.offsets(blocks["lengths"][row_idx].values.to_numpy())
    return (
        arrays.EncodedWords(pa.array(vocabulary), codes, doc_offsets),
        vocabulary[codes],
    )


def _explode_ngram_batches(
    batches: Iterator[pa.RecordBatch], n: int, buckets: int, with_counts: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams, bucketed by hash range to preserve sort order."""
    for batch in batches:
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            words, hashes = _decode_block(batch, row_idx)
            occurrences = np.sort(
                arrays.window_hashes(hashes, n)[words.positions >= n - 1]
            )
            run_offsets = arrays.run_bounds(occurrences)
            ngrams = occurrences[run_offsets[:-1]]
            bucket_ids = ((ngrams >> 32) * buckets >> 32).view(np.int64)
            offsets = arrays.run_bounds(bucket_ids)
            counts = _pack(np.diff(run_offsets), offsets) if with_counts else None
            yield _build_cell_batch(
                bucket_ids[offsets[:-1]],
                [block_id] * (len(offsets) - 1),
                _pack(ngrams, offsets),
                counts,
            )


def _sum_bucket_counts(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate per-block counts into one row per bucket, dropping n-grams below `min_count`."""
    for bucket_batches in arrays.iter_sorted_groups(batches, "bucket"):
        ngrams = np.empty(0, np.uint64)
        counts = np.empty(0, np.uint64)
        for batch in bucket_batches:
            ngrams = np.concatenate([ngrams, _unpack(batch["ngrams"])])
            counts = np.concatenate([counts, _unpack(batch["counts"])])
            sort_indices = np.argsort(ngrams)
            run_starts = arrays.run_bounds(ngrams[sort_indices])[:-1]
            ngrams = ngrams[sort_indices[run_starts]]
            counts = np.add.reduceat(counts[sort_indices], run_starts)
        if (is_frequent := counts >= min_count).any():
            packed = [ngrams[is_frequent].tobytes()], [counts[is_frequent].tobytes()]
            yield _build_cell_batch(batch["bucket"][:1], None, *packed)


def _join_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Left-join each bucket's n-grams to its counts. Unmatched n-grams get a count of 0."""
    for bucket_batches in arrays.iter_sorted_groups(batches, "bucket"):
        model_ngrams = np.zeros(1, np.uint64)
        model_counts = np.zeros(1, np.uint64)
        for batch in bucket_batches:
            if batch["block"].null_count:
                model_ngrams = _unpack(batch["ngrams"][:1])
                model_counts = _unpack(batch["counts"][:1])
                batch = batch[1:]
            query_ngrams = _unpack(batch["ngrams"])
            indices = np.minimum(
                np.searchsorted(model_ngrams, query_ngrams), len(model_ngrams) - 1
            )
            offsets = arrays.offsets(pc.binary_length(batch["ngrams"]).to_numpy() // 8)
            counts = model_counts[indices] * (model_ngrams[indices] == query_ngrams)
            counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            packed = {
                "width": np.full(len(batch), counts.itemsize),
                "counts": _pack(counts, offsets),
            }
            yield pa.record_batch(
                {"bucket": batch["bucket"], "block": batch["block"]} | packed
            )


@dataclass(frozen=True)
class _BackoffScorer:
    order: int
    n_words: int
    factor: float
    leave_out: bool

    def sum_per_document(self, block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        """Score each word in a block from its joined n-gram counts and sum by document."""
        words, hashes = _decode_block(block, 0)
        doc_indices = words.owners
        positions = words.positions
        context_counts = (self.n_words - words.lengths * self.leave_out)[doc_indices]
        relative_freqs = 1 / (context_counts + 1)
        matched_orders = np.zeros(len(hashes), np.int64)
        for n in range(1, self.order + 1):
            order_counts = joined_counts.filter(
                pc.equal(joined_counts["n"], n)
            ).sort_by("bucket")
            counts = np.zeros(len(hashes), np.int64)
            has_context = positions >= n - 1
            ngrams = arrays.window_hashes(hashes, n)[has_context]
            counts[has_context] = self._counts_of_uses(
                ngrams, doc_indices[has_context], order_counts
            )
            is_known = counts > 0
            relative_freqs[is_known], matched_orders[is_known] = (
                counts[is_known] / context_counts[is_known],
                n,
            )
            context_counts = np.roll(counts, 1)
        backoffs = np.minimum(positions + 1, self.order) - matched_orders
        scores = np.log10(relative_freqs) + backoffs * math.log10(self.factor)
        sum_by_doc = partial(np.bincount, doc_indices, minlength=len(words.lengths))
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": words.lengths,
                "n_backoffs": sum_by_doc(backoffs).astype(np.int64),
                "log10_score": sum_by_doc(scores).astype(np.float64),
            }
        )

    def _counts_of_uses(
        self, ngrams: np.ndarray, doc_indices: np.ndarray, joined_counts: pa.Table
    ) -> np.ndarray:
        """Map the joined counts of the sorted distinct n-grams back to each occurrence."""
        _, ngram_indices, block_counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        cells = zip(
            joined_counts["counts"].to_pylist(), joined_counts["width"].to_pylist()
        )
        bucket_counts = [np.frombuffer(packed, f"u{width}") for packed, width in cells]
        counts = np.concatenate(
            [*bucket_counts, ngram_indices[:0]], dtype=np.int64, casting="unsafe"
        )[ngram_indices]
        if self.leave_out:
            repeated_indices = np.flatnonzero(block_counts[ngram_indices] > 1)
            doc_ngram_keys = (
                doc_indices[repeated_indices] << 32 | ngram_indices[repeated_indices]
            )
            _, key_indices, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts -= 1
            counts[repeated_indices] -= in_doc_counts[key_indices] - 1
        return counts


def _build_cell_batch(*columns: object) -> pa.RecordBatch:
    """Build a record batch with `CELL_ARROW_SCHEMA`. Columns passed as None are all null."""
    filled_columns = [
        pa.nulls(len(columns[0])) if column is None else column for column in columns
    ]
    return pa.record_batch(filled_columns, schema=CELL_ARROW_SCHEMA)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary array with one element per pair of consecutive offsets."""
    byte_offsets = (values.itemsize * offsets).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.Array) -> np.ndarray:
    """Unpack a binary array into a flat uint64 array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint64)
