"""Held-out accuracy, sparsity and calibration of the language identifier, on synthetic languages."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from coursecast.llm import language_id, queries
from coursecast.llm.language_id import (
    Featurizer,
    LanguageSettings,
    identify_languages,
    train_language_model,
)
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka la mo ti su", "bb": "ka la mo ré vu", "cc": "ка ло ми"}
SMALL_MODEL_SETTINGS = LanguageSettings(feature_bits=12)


def generate_samples(seed, count, noise=0.0):
    rng = random.Random(seed)
    for lang in rng.choices(list(SYLLABLES), [60, 38, 2], k=count):
        words = ("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(6))
        yield " ".join(words), (
            rng.choice(["aa", "bb"]) if rng.random() < noise else lang
        )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_samples(1, 3000),
        *[("kalamo", "aa")] * 1500,
        (None, "dd"),
        ("12", "ee"),
        ("ka", None),
    ]
    return train_language_model(
        make_labelled_df(spark, rows), replace(SMALL_MODEL_SETTINGS, max_examples=1500)
    )


def test_learns_rare_languages_from_capped_sample(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        sum(model.predict(text)[0] != lang for text, lang in generate_samples(2, 1000))
        <= 2
    )


def test_temperature_scaling_calibrates_scores_on_noisy_labels(spark):
    noisy_model = train_language_model(
        make_labelled_df(spark, generate_samples(3, 10_000, noise=0.4)),
        SMALL_MODEL_SETTINGS,
    )
    predictions = [
        (*noisy_model.predict(text), lang)
        for text, lang in generate_samples(4, 2000, noise=0.4)
    ]
    accuracy = np.mean([predicted == lang for predicted, _, lang in predictions])
    assert noisy_model.temperature != 1
    assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparse_model = train_language_model(
        make_labelled_df(spark, generate_samples(1, 600)),
        replace(SMALL_MODEL_SETTINGS, l1=1.0),
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_splitting_text_into_spans_preserves_ngram_counts(monkeypatch):
    featurizer = Featurizer.unweighted(LanguageSettings(feature_bits=22))
    text = "Abra, cadabra! é"
    normalized = " abra  cadabra  é "
    ngrams = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    single_span_counts = featurizer.counts(text)
    assert sorted(single_span_counts[1]) == sorted(ngrams.values())
    for span in (5, 17):
        monkeypatch.setattr(language_id, "SPAN_CHARACTERS", span)
        assert np.array_equal(featurizer.counts(text), single_span_counts)


def test_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 ?! \u0301"),
        (2, "1 " * 600_000 + "каломи мило каками ломика"),
    ]
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, rows), model)
    )
    assert Counter(row[0] for row in predictions) == Counter(row[0] for row in rows)
    assert {row[0] for row in predictions if row[1:] == ("und", 0.0)} == {
        900,
        901,
        902,
        1,
        None,
    }
    assert all(0 <= score <= 1 for _, _, score in predictions)
    assert [lang for doc_id, lang, _ in predictions if doc_id == 2] == ["cc"]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "result"), [([], ("und", 0.0)), ([("ka", "aa")], ("aa", 1.0))]
)
def test_empty_or_single_language_training_set(spark, rows, result):
    model = train_language_model(make_labelled_df(spark, rows), SMALL_MODEL_SETTINGS)
    assert_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), model),
        [(1, *result)],
    )


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    docs_df = queries.load(spark, data_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
