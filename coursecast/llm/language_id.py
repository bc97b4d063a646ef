"""Language identification using sparse multinomial logistic regression.

Features are L2-normalised TF-IDF weights of hashed character n-grams. The model is trained with
FTRL-Proximal (McMahan et al., 2013) and L1 and L2 regularisation: in each epoch, every shard
starts from the same broadcast state, and Spark averages the per-shard updates. Scores are then
calibrated by temperature scaling on a held-out set.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from coursecast.llm import arrays
from coursecast.llm.frames import (
    repartition_if_small,
    materialize,
    broadcast_model,
    select_texts,
    limit_arrow_batch_size,
    valid_utf8_text,
)

UNDETERMINED = "und"

EXAMPLES_PER_SHARD = 1000
SPAN_CHARACTERS = 2**20
MAX_WEIGHTS = 2**26

# About 1 in CALIBRATION_DIVISOR examples is held out for a grid search over TEMPERATURES.
CALIBRATION_DIVISOR = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)

# Fibonacci hashing constant (2^32 / golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters for the language identifier.

    Document frequencies are computed over all labelled rows. The regression uses at most
    `max_examples` distinct texts, sampled by hash and balanced across languages where the data
    allows. N-grams of up to `longest_ngram` characters are hashed into `2**feature_bits` features.
    `alpha` and `beta` control the FTRL learning rates; `l1` and `l2` control regularisation.
    """

    max_examples: int = 20_000
    longest_ngram: int = 3
    feature_bits: int = 18
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class Featurizer:
    """Extracts hashed character n-grams from lower-cased text, treating non-letters as spaces."""

    longest: int
    bits: int
    readings: np.ndarray
    idf: np.ndarray

    @classmethod
    def unweighted(cls, settings: LanguageSettings) -> Featurizer:
        """Create a featurizer with all IDF weights set to 1."""
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter_or_mark = [
            unicodedata.category(chr(cp))[0] in "LM" for cp in range(len(code_points))
        ]
        char_map = np.where(is_letter_or_mark, code_points, ord(" "))
        bits = settings.feature_bits
        return cls(settings.longest_ngram, bits, char_map, np.ones(2**bits, np.float32))

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices of a text and their term frequencies."""
        padded = f" {text.lower()} "
        if len(padded) <= SPAN_CHARACTERS:
            features = np.sort(self._features(padded, 0))
            bounds = arrays.run_bounds(features)
            return features[bounds[:-1]].astype(np.int64), bounds[1:] - bounds[:-1]
        counts = sum(
            np.bincount(self._features(padded, start), minlength=len(self.idf))
            for start in range(0, len(padded), SPAN_CHARACTERS)
        )
        return np.flatnonzero(counts), counts[counts > 0]

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of a text and their L2-normalised TF-IDF weights."""
        features, counts = self.counts(text)
        weights = (1 + np.log(counts.astype(np.float32))) * self.idf[features]
        return features, weights / np.sqrt(weights @ weights)

    def _features(self, text: str, start: int) -> np.ndarray:
        """Return the feature index of each n-gram that begins in the span at offset `start`."""
        span = text[start : start + SPAN_CHARACTERS + self.longest - 1]
        code_points = self.readings.take(
            np.frombuffer(span.encode("utf-32-le"), np.uint32)
        )
        state = np.ones(len(code_points) + 1, np.uint32)
        hashes = []
        for offset in range(self.longest):
            state = (
                state[:-1] ^ state[:-1] >> 15 ^ code_points[offset:]
            ) * HASH_MULTIPLIER
            hashes.append(state[:SPAN_CHARACTERS])
        return np.concatenate(hashes) >> (32 - self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier over sorted `languages`; `weights` has shape (features, languages)."""

    languages: list[str]
    featurizer: Featurizer
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        features, values = self.featurizer.vector(text)
        return (values @ self.weights.take(features, axis=0)).astype(np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probabilities = np.exp(_log_softmax(self.logits(text) / self.temperature))
        return self.languages[probabilities.argmax()], probabilities.max()


def train_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train the language identifier on a DataFrame with `text` and `lang` columns.

    Rows with a null in either column or no letters in the text are ignored. If there are too few
    examples for a calibration set, the temperature stays at 1. The model is broadcast to every
    task, so a ValueError is raised if languages times features exceeds `MAX_WEIGHTS`.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    rows = labelled.select(valid_utf8_text().alias("text"), col("lang").cast("string"))
    rows = rows.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", shiftrightunsigned(xxhash64("text", "lang"), 1))
    sample_keys = materialize(rows.select("lang", "draw"))
    max_languages = MAX_WEIGHTS >> settings.feature_bits
    lang_counts = dict(
        sample_keys.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages; lower feature_bits for so many."
        )

    featurizer = _fit_idf(
        Featurizer.unweighted(settings), rows, sum(lang_counts.values())
    )
    model = LanguageModel(sorted(lang_counts), featurizer)
    if not lang_counts:
        return model
    sampled = broadcast(
        _sample_examples(sample_keys, lang_counts, settings.max_examples)
    )
    examples = materialize(rows.join(sampled, "draw").distinct())
    model = replace(
        model, weights=_fit(examples.filter("NOT calibrates"), model, settings)
    )
    return replace(
        model, temperature=_fit_temperature(examples.filter("calibrates"), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full text, returning `doc_id`, `lang_pred` and `score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. IDs are passed through, so null or duplicate IDs
    do not affect predictions.
    """
    predict = partial(_predict, model=broadcast_model(docs.sparkSession, model))
    return select_texts(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _fit_idf(featurizer: Featurizer, rows: DataFrame, n_rows: int) -> Featurizer:
    """Return a copy of the featurizer with smoothed IDF weights fitted on `rows`."""
    count_features = partial(
        _count_features, featurizer=broadcast_model(rows.sparkSession, featurizer)
    )
    partial_counts = repartition_if_small(rows.select("text")).mapInArrow(
        count_features, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(len(featurizer.idf))
    doc_freqs[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    idf = 1 + np.log((1 + n_rows) / (1 + doc_freqs))
    return replace(featurizer, idf=idf.astype(np.float32))


def _sample_examples(
    sample_keys: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` keys and flag the calibration set in `calibrates`.

    The first example of each language is always used for training.
    """
    lang_count = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    ranked = sample_keys.distinct().orderBy(
        col("draw").cast("double") * lang_count, "draw"
    )
    not_first = "draw > min(draw) OVER (PARTITION BY lang)"
    is_calibration = f"draw % {CALIBRATION_DIVISOR} = 0 AND {not_first} AS calibrates"
    return ranked.limit(max_examples).selectExpr("draw", is_calibration)


def _fit(
    examples: DataFrame, untrained_model: LanguageModel, settings: LanguageSettings
) -> np.ndarray:
    spark = examples.sparkSession
    n_shards = math.ceil(examples.count() / EXAMPLES_PER_SHARD)
    examples = examples.withColumn("shard", pmod(xxhash64("draw"), lit(n_shards)))
    by_shard = examples.repartition(2 * n_shards, "shard").groupBy("shard")
    model = broadcast_model(spark, untrained_model)
    state = np.zeros(
        (2, len(untrained_model.featurizer.idf), len(untrained_model.languages)),
        np.float32,
    )
    for _ in range(settings.epochs):
        broadcast_state = broadcast_model(spark, state)
        deltas = by_shard.applyInArrow(
            lambda shard: _run_epoch(
                shard, model.value, broadcast_state.value, settings
            ),
            "place long, change float",
        )
        totals = deltas.groupBy("place").agg(F.sum("change").alias("change")).toArrow()
        state.reshape(-1)[totals["place"].to_numpy()] += (
            totals["change"].to_numpy() / n_shards
        )
        broadcast_state.destroy()
    return _compute_ftrl_weights(*state, settings)


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute FTRL weights from the sums of adjusted gradients `z` and squared gradients `n`."""
    soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _run_epoch(
    shard: pa.Table,
    model: LanguageModel,
    initial_state: np.ndarray,
    settings: LanguageSettings,
) -> pa.Table:
    """Run one epoch of online FTRL updates on a shard and return the non-zero state deltas."""
    z, n = state = initial_state.copy()
    shard = shard.sort_by("draw")
    for text, lang in zip(shard["text"], shard["lang"]):
        features, values = model.featurizer.vector(text.as_py())
        old_z = z.take(features, axis=0)
        old_n = n.take(features, axis=0)
        weights = _compute_ftrl_weights(old_z, old_n, settings)
        errors = np.exp(_log_softmax(values @ weights))
        errors[model.languages.index(lang.as_py())] -= 1
        gradient = np.outer(values, errors)
        n[features] = new_n = old_n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha
        z[features] = old_z + gradient - sigma * weights
    deltas = (state - initial_state).ravel()
    return pa.table({"place": np.flatnonzero(deltas), "change": deltas[deltas != 0]})


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss.

    Labels are smoothed as in Platt scaling, so an optimum exists even with no misclassifications.
    """
    n_examples = examples.count()
    if n_examples == 0 or len(model.languages) == 1:
        return 1.0
    compute_losses = partial(
        _compute_temperature_losses,
        model=broadcast_model(examples.sparkSession, model),
        doubt=1 / (n_examples + 2),
    )
    by_temperature = examples.mapInArrow(
        compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    return (
        by_temperature.agg(F.sum("loss").alias("loss"))
        .orderBy("loss", "temperature")
        .first()[0]
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _count_features(
    batches: Iterator[pa.RecordBatch], featurizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(featurizer.value.idf), np.int64)
    for batch in arrays.split_batches(batches):
        for text in batch["text"].to_pylist():
            doc_freqs[featurizer.value.counts(text)[0]] += 1
    features = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"feature": features, "n": doc_freqs[features]})


def _compute_temperature_losses(
    batches: Iterator[pa.RecordBatch], model: Broadcast, doubt: float
) -> Iterator[pa.RecordBatch]:
    losses = np.zeros(len(TEMPERATURES))
    for batch in arrays.split_batches(batches):
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            log_probs = _log_softmax(model.value.logits(text) / TEMPERATURES[:, None])
            label_log_probs = log_probs[:, model.value.languages.index(lang)]
            losses -= (1 - doubt) * label_log_probs + doubt * log_probs.mean(axis=1)
    yield pa.record_batch({"temperature": TEMPERATURES, "loss": losses})


def _predict(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        languages, scores = zip(*map(model.value.predict, batch["text"].to_pylist()))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
        )
