"""Compute exact token counts for texts of any length using overlapping chunks.

Tokenizing a text takes roughly 100 times its size in memory, so long texts are encoded in
chunks. Tokens near a chunk edge may be wrong, so adjacent chunks overlap and are spliced at a
stable boundary that neither edge can affect.

The boundary is stable because the tokenizer splits text into words from left to right and
encodes each word independently. The left chunk is correct from its previous splice up to the
words at its end. If both chunks start a word at the same offset, they split identically from
there on. This is verified on the following words, which must have the same offsets and IDs in
both chunks and lie outside a margin around both edges. If the overlap has no such words, it is
doubled until it does, or until the left chunk reaches the end of the text.

A text that fits in one chunk needs no splicing or offsets.
"""

from __future__ import annotations

import os
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from coursecast.llm import arrays
from coursecast.llm.frames import broadcast_model, select_texts

MIN_MATCHING_WORDS = 3
MIN_MARGIN = 8
WORDS_PER_CALL = 256

# Adjacent strings that would tokenize differently if whitespace did not act as a separator.
PROBE_WORDS = ("in", "to", "'", "s", "1", "2", ".", ".", "", "E", "\u0301", "日", "本")


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens`, `n_chunks` and `n_widenings` for each row.

    `tokenizer_path` points to a `tokenizers` JSON file. Counts cover the full text, without
    truncation, padding or added special tokens. Null and empty texts have 0 tokens. Document IDs
    are passed through, so null or duplicate IDs do not affect the result.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk.")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    counter = broadcast_model(
        docs_df.sparkSession, ChunkedCounter(tokenizer, chunk_chars, overlap_chars)
    )
    output_schema = (
        "doc_id long, n_bytes long, n_tokens long, n_chunks long, n_widenings long"
    )
    return select_texts(docs_df).mapInArrow(
        partial(_count_batch_tokens, counter=counter), output_schema
    )


class TokenCountResult(NamedTuple):
    """The number of tokens, chunks and overlap doublings for one text."""

    n_tokens: int
    n_chunks: int
    n_widenings: int


class _Word(NamedTuple):
    start: int
    end: int
    ids: tuple[int, ...]


class _Chunk:
    """The encoding of `text[start:end]`, with offsets relative to the full text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        self.encoding = tokenizer.encode(text[start:end], add_special_tokens=False)

    def word_runs(self, start_char: int, end_char: int) -> dict[tuple[_Word, ...], int]:
        """Map each window of complete words in a character range to its first token index."""
        encoding, ids = self.encoding, self.encoding.ids

        def get_span(token_idx: int) -> tuple[int, int]:
            start, end = encoding.token_to_chars(token_idx)
            return self.start + start, self.start + end

        start_idx, end_idx = (
            bisect_left(range(len(ids)), (offset,), key=get_span)
            for offset in (start_char, end_char)
        )
        tokens_by_word = [
            list(group)
            for _, group in groupby(range(start_idx, end_idx), encoding.token_to_word)
        ]
        token_bounds = [(tokens[0], tokens[-1]) for tokens in tokens_by_word[1:-1]]
        words = [
            _Word(get_span(first)[0], get_span(last)[1], tuple(ids[first : last + 1]))
            for first, last in token_bounds
        ]
        return {
            tuple(words[i : i + MIN_MATCHING_WORDS]): token_bounds[i][0]
            for i in range(len(words) - MIN_MATCHING_WORDS + 1)
        }


class ChunkedCounter:
    """Counts tokens while keeping at most two chunk encodings in memory."""

    def __init__(
        self, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._chunk = chunk_chars
        self._overlap = overlap_chars
        # A special token split by a chunk edge is encoded as plain text, so the margin must cover it.
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        self._margin = max(
            [MIN_MARGIN, *(len(token.content) for token in special_tokens)]
        )
        self._drops_white_space = self._counts_words_apart(
            token.content for token in special_tokens
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix with one row of `TokenCountResult` values per text.

        If the tokenizer drops whitespace, each distinct word in the single-chunk texts is
        encoded only once.
        """
        counts = np.tile([0, 1, 0], (len(texts), 1))
        fast_path_mask = (
            pc.utf8_length(texts).to_numpy() <= self._chunk
        ) & self._drops_white_space
        words = arrays.EncodedWords.of(texts.filter(fast_path_mask))
        tokens_per_word = self._sizes(words.vocabulary.to_numpy(zero_copy_only=False))
        counts[fast_path_mask, 0] = np.diff(
            arrays.offsets(tokens_per_word[words.codes])[words.starts]
        )
        for row_idx in np.flatnonzero(~fast_path_mask):
            counts[row_idx] = self.count(texts[row_idx].as_py())
        return counts

    def count(self, text: str) -> TokenCountResult:
        """Count tokens chunk by chunk, matching the result of encoding the full text at once."""
        encode_chunk = partial(_Chunk, self._tokenizer, text)
        left = encode_chunk(0, self._chunk)
        token_offset = 0
        n_chunks = 1
        n_widenings = 0
        while left.end < len(text):
            right = encode_chunk(
                left.end - self._overlap, left.end - self._overlap + self._chunk
            )
            while not (boundary := self._common_boundary(left, right)):
                n_widenings += 1
                left = encode_chunk(left.start, 2 * left.end - right.start)
                if left.end == len(text):
                    return TokenCountResult(
                        token_offset + len(left.encoding), n_chunks, n_widenings
                    )
                if right.end <= left.end:
                    right = encode_chunk(right.start, left.end + self._chunk)
            left = right
            token_offset = token_offset + boundary[0] - boundary[1]
            n_chunks = n_chunks + 1
        return TokenCountResult(
            token_offset + len(left.encoding), n_chunks, n_widenings
        )

    def _common_boundary(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return the index in each chunk of the token after a stable boundary, if one exists."""
        safe_range = right.start + self._margin, left.end - self._margin
        left_runs = left.word_runs(*safe_range)
        right_runs = right.word_runs(*safe_range)
        return next(
            (
                (token_idx, right_runs[run])
                for run, token_idx in left_runs.items()
                if run in right_runs
            ),
            None,
        )

    def _sizes(self, texts: Iterable[str]) -> np.ndarray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(map(encode, batched(texts, WORDS_PER_CALL)))
        return np.fromiter(map(len, encodings), np.int64)

    def _counts_words_apart(self, special_tokens: Iterable[str]) -> bool:
        """Return whether ASCII whitespace neither produces tokens nor affects adjacent ones."""

        def encode_ids(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        probe_texts = (
            sep.join(["", *PROBE_WORDS, *special_tokens, ""])
            for sep in string.whitespace
        )
        return all(
            encode_ids(text) == [*chain(*map(encode_ids, text.split()))]
            for text in probe_texts
        )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], counter: Broadcast
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in arrays.split_batches(batches):
        texts = batch["text"].fill_null("")
        counts = counter.value.count_all(texts)
        base_columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
        }
        yield pa.record_batch(
            base_columns | dict(zip(TokenCountResult._fields, counts.T))
        )
