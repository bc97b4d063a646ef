"""Executor-side Arrow and NumPy helpers for batch slicing, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 2**20

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(offsets(sizes)[:-1] // target_bytes))
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `SLICE_BYTES` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one batch iterator per key. The partition must be sorted by the integer `key`."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from (
                (keys[start], batch[start:end])
                for start, end in pairwise(run_bounds(keys))
            )

    return (
        map(itemgetter(1), group) for _, group in groupby(iter_runs(), itemgetter(0))
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(list_offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of up to `width` values ending at each position."""
    result = hashes
    for _ in range(width - 1):
        result, previous = hashes.copy(), result
        result[1:] += previous[:-1] * HASH_MULTIPLIER
    return result


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once.

    The words of text `i` are `vocabulary[codes[starts[i]:starts[i + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize texts on ASCII whitespace. Null texts produce no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        starts = offsets(non_empty)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[non_empty], starts)

    def matches(self, pattern: str) -> EncodedWords:
        """Replace each word that is not purely alphabetic with its matches of `pattern`."""
        non_alpha = pc.if_else(pc.utf8_is_alpha(self.vocabulary), None, self.vocabulary)
        tokenized = pc.replace_substring_regex(non_alpha, f"({pattern})|.", r"\1 ")
        return self.respelled(pc.coalesce(tokenized, self.vocabulary))

    def respelled(self, replacements: pa.Array) -> EncodedWords:
        """Replace each vocabulary word with the words of its entry in `replacements`."""
        encoded = EncodedWords.of(replacements)
        counts = encoded.lengths[self.codes]
        bounds = offsets(counts)
        idx = np.arange(bounds[-1]) + np.repeat(
            encoded.starts[self.codes] - bounds[:-1], counts
        )
        return EncodedWords(encoded.vocabulary, encoded.codes[idx], bounds[self.starts])

    def counted(self) -> tuple[EncodedWords, np.ndarray]:
        """Return each text's distinct words, in no particular order, and their counts."""
        pairs = np.sort(self.owners << 32 | self.codes)
        bounds = run_bounds(pairs)
        pairs = pairs[bounds[:-1]]
        starts = np.searchsorted(pairs, np.arange(len(self.starts)) << 32)
        return EncodedWords(self.vocabulary, pairs.astype(np.int32), starts), np.diff(
            bounds
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The 0-based position of each word within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.starts[:-1], self.lengths)
