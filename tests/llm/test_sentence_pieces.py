"""Test streaming Viterbi against the SentencePiece library's IDs and the optimal segmentation."""

import random
from itertools import chain, cycle, islice
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm import queries, sentence_pieces
from coursecast.llm.sentence_pieces import PieceModel, StreamingViterbi
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "the",
    "ing",
    "tion",
    "a",
    "aa",
    "=",
    "--",
    "<s>",
    "é",
    "𐍈",
]
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(Path(model_path).read_bytes())


@hypothesis_settings
@given(
    st.text()
    | st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=90).map("".join)
)
def test_encode_matches_sentencepiece_bpe(model, library, text):
    assert model.encode(text).tolist() == library.encode(text)


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", "-=", "international"])
def test_encodes_long_runs_without_word_boundaries(model, library, unit):
    for repeats in (*range(1, 50), 5000):
        assert model.encode(unit * repeats).tolist() == library.encode(unit * repeats)


@hypothesis_settings
@given(st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999), max_size=20))
def test_decode_matches_sentencepiece(model, library, ids):
    ids_with_bos_eos = [1, *ids, 2]
    assert model.decode(np.array(ids_with_bos_eos)) == library.decode(ids_with_bos_eos)


def test_unigram_segmentation_maximizes_total_score():
    rng = random.Random(1)
    for _ in range(100):
        pieces = {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(12)),
        }
        scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
        text = "".join(rng.choices("ab", k=60))
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            suffix_pieces = (piece for piece in scores if text.endswith(piece, 0, end))
            best_scores.append(
                max(
                    best_scores[end - len(piece)] + scores[piece]
                    for piece in suffix_pieces
                )
            )
        segmentation = list(
            chain(*StreamingViterbi(scores, by_merges=False).commits(text))
        )
        assert "".join(segmentation) == text
        assert sum(map(scores.get, segmentation)) == pytest.approx(best_scores[-1])


def test_emits_pieces_incrementally_from_unbounded_stream():
    viterbi = StreamingViterbi(
        {"a": -2.0, "b": -2.0, "ab": -1.0, "bab": -9.0}, by_merges=False
    )
    assert list(islice(viterbi.commits(cycle("ab?")), 500)) == [["ab", "?"]] * 500


def test_edge_case_rows_round_trip(spark, model_path, library):
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "a▁b")]), model_path
    )
    expected = [
        (
            (doc_id, None, 0, True)
            if text is None
            else (doc_id, ids, len(ids), "▁" not in text)
        )
        for doc_id, text in [*EDGE_CASE_ROWS, (1, "a▁b")]
        for ids in [library.encode(text or "")]
    ]
    assert_rows(encoded_df, expected)
    assert_rows(
        sentence_pieces.decode(encoded_df, model_path), [*EDGE_CASE_ROWS, (1, "a b")]
    )


def test_invalid_ids_and_empty_input(spark, model_path):
    invalid_df = create_local_df(
        spark, enumerate([[-1], [32_000], [None]]), "doc_id int, ids array<int>"
    )
    assert_rows(
        sentence_pieces.decode(invalid_df, model_path), [(n, None) for n in range(3)]
    )
    empty_df = sentence_pieces.encode(make_documents_df(spark, []), model_path)
    assert sentence_pieces.decode(empty_df, model_path).isEmpty()


def test_piece_ids_on_sample_documents(spark, tiny_dir, library):
    texts = collect_rows(
        queries.load(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    result_df = queries.piece_ids(spark, tiny_dir).drop("n_pieces")
    assert_rows(
        result_df, [(doc_id, library.encode(text), True) for doc_id, text in texts]
    )
