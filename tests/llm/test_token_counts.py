"""Test chunked token counts against encoding each text without chunking."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coursecast.llm import queries
from coursecast.llm.token_counts import ChunkedCounter, count_tokens
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

# Synthetic chunk boundary edge cases: contractions, combining marks, special tokens and long runs.
FRAGMENTS = [
    *(
        " ",
        " ",
        "\n\n",
        " " * 40,
        "word",
        "Straße",
        "İ",
        "'s",
        "'ll",
        "'",
        "!?",
        "2024",
        "日本",
        "😀",
    ),
    *(
        "e\u0301",
        "\u0323" * 30,
        "\u1100\u1161\u11a8",
        "<|endoftext|>",
        "<|endof",
        "x" * 150,
    ),
]


def count_tokens_unchunked(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path(queries.TOKEN_COUNT_TOKENIZER))


@pytest.mark.parametrize("name", [queries.TOKEN_COUNT_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize(("chunk", "overlap"), [(16, 1), (64, 40), (300, 100)])
def test_chunked_counts_match_unchunked_counts(name, chunk, overlap):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    rng = random.Random(chunk)
    texts = [
        "".join(rng.choices(rng.sample(FRAGMENTS, rng.randint(1, 12)), k=length))
        for length in [120, 5] * 120
    ]
    token_counts, chunk_counts, _ = (
        ChunkedCounter(tokenizer, chunk, overlap).count_all(pa.array(texts)).T
    )
    assert token_counts.tolist() == [
        count_tokens_unchunked(tokenizer, text) for text in texts
    ]
    assert sum(chunk_counts > 1) > 80


def test_overlap_widens_only_when_it_contains_no_boundary(tokenizer):
    counter = ChunkedCounter(tokenizer, 1000, 100)
    prose = "some plain words " * 500
    assert counter.count(prose) == (1500, 10, 0)
    text_with_long_run = prose + "ab" * 5000 + prose
    counts = counter.count(text_with_long_run)
    assert counts.n_tokens == count_tokens_unchunked(tokenizer, text_with_long_run)
    assert 0 < counts.n_widenings < 10 and counts.n_chunks > 12


def test_edge_case_rows_and_empty_input(spark, tokenizer):
    path = queries.tokenizer_path(queries.TOKEN_COUNT_TOKENIZER)
    result_df = count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), path).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), count_tokens_unchunked(tokenizer, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(result_df, expected)
    assert count_tokens(make_documents_df(spark, []), path).isEmpty()


def test_token_counts_on_sample_documents(spark, tiny_dir, tokenizer):
    texts = collect_rows(
        queries.load(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    counts = [
        (doc_id, count_tokens_unchunked(tokenizer, text)) for doc_id, text in texts
    ]
    result_df = queries.document_token_counts(spark, tiny_dir)
    expected = [(doc_id, count, count > 2048) for doc_id, count in counts]
    assert_rows(result_df.select("doc_id", "n_tokens", "over_limit"), expected)
