"""Test Stupid Backoff scores against a pure-Python reference implementation."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq

from coursecast.llm import ngram_lm
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def tokenize(text):
    return tuple(re.findall(r"[^ \t-\r]+", (text or "").lower()))


def count_ngrams(text, order):
    words = tokenize(text)
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def brute_force(rows, train_rows, order, leave_out):
    counts = Counter()
    for _, text in train_rows:
        counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        held_out_counts = count_ngrams(text, order) if leave_out else Counter()
        words, backoffs, score = tokenize(text), 0, 0.0
        for end in range(1, len(words) + 1):
            ngram = words[max(0, end - order) : end]
            while ngram and counts[ngram] == held_out_counts[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            relative_freq = (
                (counts[ngram] - held_out_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
            score += math.log10(relative_freq)
        score += backoffs * math.log10(0.4)
        yield doc_id, len(words), backoffs, score, (
            10 ** (-score / len(words)) if words else None
        )


def generate_corpus(seed, vocab_size):
    rng = random.Random(seed)
    return [
        (n, " ".join(random_words(rng, rng.randrange(40), vocab_size)))
        for n in range(120)
    ]


def test_score_matches_hand_computed_example(spark):
    model = ngram_lm.count_ngrams(
        make_documents_df(spark, [(1, "a b c"), (2, "A b d")])
    )
    score = math.log10(2 / 6 * 2 / 2 * 1 / 2 * (0.4**2 * 1 / 6) * (0.4**3 / 7))
    scored_df = ngram_lm.score_documents(
        make_documents_df(spark, [(3, "a b c d new")]), model
    )
    assert_rows(scored_df, [(3, 5, 5, score, 10 ** (-score / 5))])


def test_leave_one_out_scores_match_brute_force(spark):
    rows = generate_corpus(1, 12) + EDGE_CASE_ROWS
    scored_df = ngram_lm.score_leave_one_out(make_documents_df(spark, rows))
    assert_rows(scored_df, brute_force(rows, rows, 3, leave_out=True))


def test_scores_unseen_corpus_when_buckets_span_arrow_batches(spark):
    train_rows = generate_corpus(2, 6)
    rows = generate_corpus(3, 8)
    spark.conf.set(ARROW_BATCH_SIZE_SETTING, "3")
    try:
        model = ngram_lm.count_ngrams(make_documents_df(spark, train_rows), order=4)
        scored_df = ngram_lm.score_documents(make_documents_df(spark, rows), model)
        assert_rows(scored_df, brute_force(rows, train_rows, 4, leave_out=False))
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_SETTING)


def test_empty_input_and_null_text(spark):
    assert ngram_lm.score_leave_one_out(make_documents_df(spark, []), order=1).isEmpty()
    scored_df = ngram_lm.score_leave_one_out(
        make_documents_df(spark, [(1, None)]), order=2
    )
    assert_rows(scored_df, [(1, 0, 0, 0.0, None)])


def test_blocks_and_buckets_are_written_one_per_row_group(spark):
    spark.conf.set(ARROW_BATCH_SIZE_SETTING, "3")
    try:
        blocks_df = ngram_lm._build_blocks(
            make_documents_df(spark, generate_corpus(4, 200))
        )
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_SETTING)
    for df in (
        blocks_df,
        *ngram_lm._build_count_tables(blocks_df, order=1, min_count=1).tables,
    ):
        footers = [pq.read_metadata(urlparse(file).path) for file in df.inputFiles()]
        assert max(footer.num_rows for footer in footers) > 1
        assert all(footer.num_row_groups == footer.num_rows for footer in footers)
