"""A toxicity classifier regularised to be invariant to identity terms.

The model is a sparse logistic regression on word and stem counts. Counts are not normalised by
text length, so padding does not dilute an insult. Toxic text often mentions the group it targets,
so a naive classifier learns to flag identity terms. To reduce this bias, every labelled sentence
with an identity term is paired with a copy in which the terms are swapped, and the difference d
of their logits is penalised (counterfactual logit pairing, Garg et al., 2019).

The penalty is log(2 cosh(d / 2)), a smooth |d| / 2. It equals the mean logistic loss of the
pair's feature difference under both labels, so MLlib minimises it along with the ordinary loss.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    lit,
    log,
    udf,
    when,
    xxhash64,
)

from coursecast.llm import arrays
from coursecast.llm.frames import (
    repartition_if_small,
    materialize,
    select_texts,
    limit_arrow_batch_size,
    valid_utf8_text,
)

# Identity terms by group. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight trans transgender",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans foreigners immigrants indians mexicans refugees",
    "boy girl man woman",
    "boys girls men women",
    "female male",
    "blind deaf disabled elderly young",
)

WORD = r"[\p{L}\p{M}\p{N}]+"
SENTENCE_END = r"(?<=[.!?])\s+|\n"
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Term counts are capped at this value and square-rooted, so repeats have diminishing weight.
SATURATING_COUNT = 9

# Counterfactual pairs have no intercept, so the intercept is modelled as a feature. Its value is
# large so that regularisation barely affects it.
INTERCEPT_VALUE = 10.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    At most `max_examples` labelled documents are sampled by a hash of their id. The vocabulary
    holds up to `max_terms` terms most strongly associated with toxic texts, each with a
    log-likelihood ratio of at least `min_evidence`. `penalty` is the elastic-net weight on the
    summed loss. Relative to a non-toxic example, a toxic one has weight `toxic_weight`, to offset
    class imbalance, and a counterfactual pair has weight `counterfactual_weight`.
    """

    max_examples: int = 50_000
    max_terms: int = 5000
    min_evidence: float = 4.0
    penalty: float = 1.0
    toxic_weight: float = 4.0
    counterfactual_weight: float = 8.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted term weights and intercept. Terms are lower-case words or stems ending in `*`."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of a full text. Null and empty texts get the base rate."""
        terms = pa.array(list(self.weights), pa.string())
        intercept = self.intercept
        weights = np.array([*self.weights.values(), 0.0])

        @arrow_udf("double")
        def logit(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), intercept)
            for chunk in arrays.iter_slices(texts):
                matched, values = _extract_terms(texts[chunk], terms)
                term_weights = weights[
                    pc.index_in(matched.vocabulary, terms).fill_null(-1).to_numpy()
                ]
                contributions = term_weights[matched.codes] * values
                logits[chunk] += np.bincount(
                    matched.owners, contributions, len(matched.lengths)
                )
            return pa.array(logits)

        return 1 / (1 + exp(-logit(text)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on `docs` joined by `doc_id` to `labels`, where `toxic` is 1 or 0.

    Label rows with a null are ignored. Duplicate ids resolve to the maximum label and text, and
    identical examples are deduplicated. If no term is selected, the model predicts the smoothed
    toxic rate for every text, which is 0.25 when there are no examples.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = materialize(_sample_examples(docs, labels, settings.max_examples))
    n_total, n_toxic = examples.agg(F.count("*"), count_if(col("label") == 1)).first()
    terms = (
        _select_toxic_terms(examples, n_total, n_toxic, settings)
        if 0 < n_toxic < n_total
        else []
    )
    if not terms:
        return ToxicityModel({}, math.log((n_toxic + 0.5) / (n_total - n_toxic + 1.5)))

    encode = partial(_build_training_rows, terms=pa.array(terms), settings=settings)
    train_df = repartition_if_small(examples).mapInArrow(
        encode, "label double, weight double, places array<long>, values array<double>"
    )
    train_df = train_df.groupBy("label", "places", "values").agg(
        F.sum("weight").alias("weight")
    )
    to_vector = udf(partial(SparseVector, len(terms) + 1), VectorUDT(), useArrow=False)
    train_df = materialize(
        train_df.select(
            "label", "weight", to_vector("places", "values").alias("features")
        )
    )
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=settings.penalty / train_df.agg(F.sum("weight")).first()[0],
        elasticNetParam=0.5,
        maxIter=80,
        tol=1e-4,
    )
    *weights, intercept = estimator.fit(train_df).coefficients.toArray().tolist()
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight
    }
    return ToxicityModel(nonzero_weights, intercept * INTERCEPT_VALUE)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and the toxicity `score` of its full text, from 0 to 1.

    Null and empty texts get the model's base rate. Ids are passed through, so null or
    duplicate ids do not affect scoring.
    """
    return select_texts(docs).select("doc_id", model.score(col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score(valid_utf8_text()) < threshold)


def swap_identities(
    sentence: str, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> str:
    """Deterministically replace each identity term with another from the same group."""
    group_by_term = {
        term: group for group in map(str.split, identity_terms) for term in group
    }
    rng = random.Random(sentence)

    def swap_term(match: re.Match) -> str:
        word = match[0].lower()
        return rng.choice(
            [term for term in group_by_term.get(word, ()) if term != word] or [match[0]]
        )

    return re.sub(r"[^\W_]+", swap_term, sentence)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct `text` and `label` rows, broadcasting at most `max_examples` ids."""
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("double").alias("label")
    )
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", coalesce(valid_utf8_text(), lit("")).alias("text"))
    labelled = texts.join(broadcast(doc_labels), "doc_id").groupBy("doc_id", "label")
    return labelled.agg(F.max("text").alias("text")).select("text", "label").distinct()


def _select_toxic_terms(
    examples: DataFrame, n_total: int, n_toxic: int, settings: ToxicitySettings
) -> list[str]:
    """Select the terms overrepresented in toxic examples, ranked by log-likelihood ratio."""
    counts = repartition_if_small(examples).mapInArrow(
        _count_terms, "term string, n long, toxic long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )

    def class_llr(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("n") * rate))
        ).otherwise(0.0)

    toxic_rate = n_toxic / n_total
    llr = class_llr(col("toxic"), toxic_rate) + class_llr(
        expr("n - toxic"), 1 - toxic_rate
    )
    is_predictive = (col("toxic") > col("n") * toxic_rate) & (
        llr >= settings.min_evidence
    )
    top_terms = (
        counts.filter(is_predictive)
        .orderBy(llr.desc(), "term")
        .limit(settings.max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _extract_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[arrays.EncodedWords, np.ndarray]:
    """Return each text's distinct words and stems, and their feature values.

    If `vocabulary` is given, only terms in it are returned.
    """
    words = arrays.EncodedWords.of(texts).matches(WORD)
    lowercased = pc.utf8_lower(words.vocabulary)
    word_lengths = pc.utf8_length(lowercased)
    variants = [lowercased]
    for length in STEM_LENGTHS:
        stem = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercased, 0, length), "*", ""
        )
        variants.append(pc.if_else(pc.greater_equal(word_lengths, length), stem, ""))
    if vocabulary is not None:
        variants = [
            pc.if_else(pc.is_in(variant, vocabulary), variant, "")
            for variant in variants
        ]
    terms, counts = words.respelled(
        pc.binary_join_element_wise(*variants, " ")
    ).counted()
    return terms, np.sqrt(np.minimum(counts, SATURATING_COUNT))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        terms, _ = _extract_terms(batch["text"])
        count = partial(np.bincount, minlength=len(terms.vocabulary))
        toxic_codes = terms.codes[batch["label"].to_numpy()[terms.owners] == 1]
        yield pa.record_batch(
            {
                "term": terms.vocabulary,
                "n": count(terms.codes),
                "toxic": count(toxic_codes),
            }
        )


def _build_training_rows(
    batches: Iterator[pa.RecordBatch], terms: pa.Array, settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Yield sparse features per example, plus each counterfactual difference under both labels."""

    def featurize(texts: pa.Array) -> list[dict[int, float]]:
        matched, values = _extract_terms(texts, terms)
        indices = pc.index_in(matched.vocabulary, terms).take(matched.codes).to_numpy()
        spans = (slice(*bounds) for bounds in pairwise(matched.starts))
        return [
            dict(zip(indices[span].tolist(), values[span].tolist())) for span in spans
        ]

    def make_row(label: float, weight: float, features: dict[int, float]) -> dict:
        indices = sorted(features)
        values = [features[i] for i in indices]
        return {"label": label, "weight": weight, "places": indices, "values": values}

    class_weights = {0.0: 1.0, 1.0: settings.toxic_weight}
    for batch in arrays.split_batches(batches):
        rows = [
            make_row(
                label, class_weights[label], features | {len(terms): INTERCEPT_VALUE}
            )
            for label, features in zip(
                batch["label"].to_pylist(), featurize(batch["text"])
            )
        ]
        # MLlib drops zero-variance features. An all-zero row prevents that, and only adds a
        # constant to the loss.
        rows.append(make_row(0.0, len(rows) / 2, {}))
        for original, swapped in zip(
            *map(featurize, _build_counterfactual_pairs(batch["text"], settings))
        ):
            changed_features = dict(original.items() ^ swapped.items())
            delta = {
                i: original.get(i, 0) - swapped.get(i, 0) for i in changed_features
            }
            if delta and settings.counterfactual_weight:
                rows += [
                    make_row(label, settings.counterfactual_weight / 2, delta)
                    for label in (0, 1)
                ]
        yield pa.RecordBatch.from_pylist(rows)


def _build_counterfactual_pairs(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[pa.Array, pa.Array]:
    """Return the sentences that contain an identity term, and their counterfactual copies."""
    identity_pattern = "|".join(
        map(re.escape, " ".join(settings.identity_terms).split())
    )
    whole_word_pattern = rf"(?i)\b(?:{identity_pattern})\b"
    sentences = [
        sentence
        for text in texts.filter(
            pc.match_substring_regex(texts, f"(?i){identity_pattern}")
        ).to_pylist()
        for sentence in re.split(SENTENCE_END, text)
        if re.search(whole_word_pattern, sentence)
    ]
    swapped = [
        swap_identities(sentence, settings.identity_terms) for sentence in sentences
    ]
    return pa.array(sentences, pa.string()), pa.array(swapped, pa.string())
