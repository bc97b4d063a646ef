"""Held-out accuracy and fairness of the toxicity classifier.

All sentences are synthetic, with nonsense words as placeholders for insults.
"""

import random

import pytest
from pyspark.sql.functions import avg

from coursecast.llm import queries, toxicity
from coursecast.llm.toxicity import ToxicitySettings, score_toxicity, train_toxicity
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

INSULTS = ["zorg", "blarf", "quib", "snerk", "grock", "plonk"]
IDENTITY_TERMS = ["muslim", "gay", "women", "immigrants"]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, toxic int")
    )


def score_texts(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [score for _, score in sorted(collect_rows(scored_df))]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which identity terms appear only in toxic texts."""
    rng, rows = random.Random(1), []
    for n in range(400):
        toxic_phrase = (
            [rng.choice(IDENTITY_TERMS), rng.choice(INSULTS)] if n % 4 == 0 else []
        )
        rows.append(
            (
                n,
                " ".join(random_words(rng, 8, 40) + toxic_phrase)
                + ". Another sentence.",
            )
        )
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    label_rows += [(0, 0), (1, None), (None, 1), (900, 0), (901, 0), (904, 0), (777, 1)]
    return make_documents_df(spark, rows + EDGE_CASE_ROWS), make_labels_df(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_counterfactual_penalty_prevents_false_positives_on_identity_terms(
    spark, biased, model
):
    baseline_model = train_toxicity(*biased, ToxicitySettings(counterfactual_weight=0))
    neutral_texts = [
        f"The {term.title()} neighbours, w1 w2." for term in IDENTITY_TERMS
    ]
    assert min(score_texts(spark, baseline_model, neutral_texts)) > 0.5
    assert max(score_texts(spark, model, neutral_texts)) < 0.05


def test_detects_insults_at_any_position(spark, model):
    texts = [f"you {insult.upper()}!!" for insult in INSULTS] + [f"{LONG_TEXT} zorg"]
    assert min(score_texts(spark, model, texts)) > 0.5


def test_edge_case_rows_are_scored_and_retained(spark, model):
    null_score, empty_score, unseen_score = score_texts(
        spark, model, [None, "", "unseen"]
    )
    assert 0 < null_score == empty_score == unseen_score < 0.5
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (904, "zorg"), (None, "blarf")]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_empty_or_single_class_training_set_predicts_base_rate(spark, biased):
    docs_df, labels_df = biased
    assert score_texts(
        spark, train_toxicity(docs_df.limit(0), labels_df), ["zorg"]
    ) == [pytest.approx(0.25)]
    assert (
        score_texts(
            spark, train_toxicity(docs_df, labels_df.filter("toxic = 0")), ["zorg"]
        )[0]
        < 0.01
    )


def test_swap_changes_only_identity_terms():
    swapped = toxicity.swap_identities("A Female (not malevolent) male.")
    assert swapped == "A male (not malevolent) female."


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scored_df.filter("held_out").join(
        queries.load(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.6 and positive_rate_by_label[0] <= 0.02
