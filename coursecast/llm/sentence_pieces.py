"""SentencePiece encoding (via streaming Viterbi search) and decoding.

The search stores the best path to each character boundary as a backpointer to its last piece.
Only boundaries within the maximum piece length of the current position can still be extended.
Once all their paths converge on one boundary, the pieces before it are final, so they are
emitted and dropped from the buffer.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks and
cannot be summed. However, a sequence is a valid BPE encoding if and only if every adjacent pair
of pieces is the encoding of its concatenated text. For BPE models the search allows only those
transitions, which produces the same IDs as applying the merges.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from coursecast.llm import arrays
from coursecast.llm.frames import broadcast_model, select_texts

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_END = re.compile(f"[^{SPACE}](?={SPACE})|\\Z")
ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")

SPAN_CHARACTERS = 2**16
MEMO_ENTRIES, MEMO_KEY_LENGTH = 680_000, 40


def encode(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full text and return `doc_id`, `ids`, `n_pieces` and `round_trip`.

    No BOS or EOS tokens are added. `round_trip` is true if the IDs decode to the original text,
    which is not the case if the model's normalizer changed it. Empty texts get empty `ids` and
    null texts get null `ids`; both have 0 pieces and a true `round_trip`. Document IDs are
    passed through, so null or duplicate IDs do not affect the result.
    """
    model = broadcast_model(
        docs_df.sparkSession, PieceModel(Path(model_path).read_bytes())
    )
    output_schema = "doc_id long, ids array<int>, n_pieces long, round_trip boolean"
    return select_texts(docs_df).mapInArrow(
        partial(_encode_batches, model=model), output_schema
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode (`doc_id`, `ids`) rows into (`doc_id`, `text`) rows.

    `text` is null if `ids` is null or contains a null or out-of-vocabulary ID.
    """
    model = broadcast_model(
        encoded_df.sparkSession, PieceModel(Path(model_path).read_bytes())
    )
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<long>) AS ids"
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, model=model), "doc_id long, text string"
    )


class StreamingViterbi:
    """Segments text into scored pieces. An out-of-vocabulary character becomes its own piece."""

    UNKNOWN_PENALTY = 10.0

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores, self._by_merges = scores, by_merges
        self._unknown_score = min(scores.values()) - self.UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._prefixes = {piece[:end] for piece in scores for end in range(len(piece))}
        self._forget()

    def commits(self, text: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of the best path in batches as they become final.

        Path convergence is checked after each chunk of the maximum piece length. Checks back off
        while the paths have not converged, as can happen in a long run of one character.
        """
        if self._remembered > MEMO_ENTRIES:
            self._forget()
        # Last piece and total score of the best path to each boundary since the last commit.
        backpointers, path_scores = [""], [0.0]
        (transitions, lookback, _), check_threshold = self._states[""], 1
        for chunk in batched(text, self._longest):
            if len(backpointers) > check_threshold:
                boundary = self._meeting_point(backpointers, lookback)
                yield self._path(backpointers, boundary)
                del backpointers[:boundary], path_scores[:boundary]
                check_threshold = 2 * len(backpointers)
            for character in chunk:
                transitions, lookback, candidates = transitions[character]
                if self._by_merges:
                    for piece, offset, can_follow in candidates:
                        if can_follow[backpointers[offset]]:
                            break
                else:
                    best_score, _, piece = max(
                        (path_scores[i] + score, -i, p) for p, i, score in candidates
                    )
                    path_scores.append(best_score)
                backpointers.append(piece)
        yield self._path(backpointers, len(backpointers) - 1)

    @staticmethod
    def _meeting_point(backpointers: list[str], lookback: int) -> int:
        """Return the latest boundary shared by all paths ending within `lookback` of the end."""
        frontier = set(range(len(backpointers) - 1 - lookback, len(backpointers)))
        while len(frontier) > 1:
            frontier.remove(end := max(frontier))
            frontier.add(end - len(backpointers[end]))
        return frontier.pop()

    @staticmethod
    def _path(backpointers: list[str], end: int) -> list[str]:
        path = []
        while end:
            path.append(piece := backpointers[end])
            end -= len(piece)
        return path[::-1]

    def _forget(self) -> None:
        self._remembered, self._states = 0, _BoundedCache(self._state)
        self._may_follow = _BoundedCache(
            lambda piece: _BoundedCache(partial(self._is_encoding, second=piece))
        )

    def _state(self, tail: str) -> tuple[_BoundedCache, int, list[tuple]]:
        """Build the search state for text ending in `tail`.

        Returns the transitions keyed by next character, the maximum lookback of an incomplete
        piece, and the candidate pieces ending here. Each candidate has its relative start offset
        and either its score (unigram) or a lookup of valid predecessors (BPE).
        """
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        prefix = next(suffix for suffix in suffixes if suffix in self._prefixes)
        self._remembered += 1
        if tail not in (prefix, *pieces):
            return self._states[tail[1:]]
        if self._by_merges:
            criteria = [self._may_follow[piece] for piece in pieces]
        else:
            criteria = [
                self._scores.get(piece, self._unknown_score) for piece in pieces
            ]
        candidates = [
            (piece, -len(piece), criterion)
            for piece, criterion in zip(pieces, criteria)
        ]
        return (
            _BoundedCache(lambda character: self._states[prefix + character]),
            len(prefix),
            candidates,
        )

    def _is_encoding(self, first: str, second: str) -> bool:
        """Return whether applying BPE merges to `first + second` yields the same two pieces."""
        self._remembered += 1
        symbols = list(first + second)
        scores = self._scores
        while len(symbols) > 1:
            ranks = [
                scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            merge_idx = ranks.index(best_rank)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == ([first, second] if first else [second])


class PieceModel:
    """A SentencePiece unigram or BPE model. User-defined symbols are not supported.

    The `sentencepiece` library loads the model and normalizes text, but is not used to segment it.
    """

    def __init__(self, model_file: bytes) -> None:
        self._file = model_file
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_file
        )
        self._ids = {}
        self._byte_ids = {}
        self._unknown_id = processor.unk_id()
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                self._ids[piece] = piece_id
        self._surfaces = np.array(surfaces, dtype=object)
        self._adds_space = processor.normalize("a").startswith(SPACE)
        self._spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._search = StreamingViterbi(scores, by_merges=not self._is_unigram())
        self._packed_pieces = _BoundedCache(self._packed_piece)
        self._packed_words = _BoundedCache(self._packed_ids)

    def __reduce__(self) -> tuple:
        return PieceModel, (self._file,)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as piece IDs.

        If no piece spans two words, all paths converge at every word boundary, so each word is
        encoded independently and the result is cached.
        """
        text = self._library.normalize(text)
        word_chunks = [[text]] if self._spans_words else _iter_word_chunks(text)
        packed = (
            b"".join(map(self._packed_words.__getitem__, words))
            for words in word_chunks
        )
        ids = np.frombuffer(b"".join(packed), np.int32)
        if self._byte_ids:
            return ids
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        return ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode IDs, replacing each invalid byte with U+FFFD. Return None for out-of-range IDs."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            return None
        text_bytes = b"".join(self._surfaces[ids].tolist())
        first_id = next(
            (int(piece_id) for piece_id in ids if self._surfaces[piece_id]),
            self._unknown_id,
        )
        if self._adds_space and self._library.id_to_piece(first_id).startswith(SPACE):
            text_bytes = text_bytes[1:]
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return ESCAPED_BYTE.sub("�", text_bytes.decode(errors="surrogateescape"))

    def _packed_ids(self, text: str) -> bytes:
        pieces = chain.from_iterable(self._search.commits(text))
        return b"".join(map(self._packed_pieces.__getitem__, pieces))

    def _packed_piece(self, piece: str) -> bytes:
        if piece in self._ids or not self._byte_ids:
            return array("i", [self._ids.get(piece, self._unknown_id)]).tobytes()
        return array("i", map(self._byte_ids.get, piece.encode())).tobytes()

    def _is_unigram(self) -> bool:
        """Probe for n-best support (unigram only), as the library does not expose model type."""
        try:
            self._library.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True


class _BoundedCache(dict):
    """A size-limited cache that memoizes a function for short keys.

    When full, it evicts the newer half, since frequent keys tend to be inserted early.
    """

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: str) -> object:
        value = self._function(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                for _ in range(MEMO_ENTRIES // 2):
                    self.popitem()
            self[key] = value
        return value


def _iter_word_chunks(text: str) -> Iterator[list[str]]:
    start = 0
    while start < len(text):
        end = WORD_END.search(text, start + SPAN_CHARACTERS).end()
        yield WORD.findall(text, start, end)
        start = end


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        piece_model, texts = model.value, batch["text"].fill_null("").to_pylist()
        encoded = [piece_model.encode(text) for text in texts]
        piece_counts = np.array([len(ids) for ids in encoded])
        offsets = pa.array(arrays.offsets(piece_counts), pa.int32())
        null_mask = batch["text"].is_null()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(
                    offsets, np.concatenate(encoded), mask=null_mask
                ),
                "n_pieces": piece_counts,
                "round_trip": [
                    piece_model.decode(ids) == text for ids, text in zip(encoded, texts)
                ],
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            (
                model.value.decode(ids.values.fill_null(-1).to_numpy())
                if ids.is_valid
                else None
            )
            for ids in batch["ids"]
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
        )
