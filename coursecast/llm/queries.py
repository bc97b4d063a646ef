"""Queries that run each corpus operator on its full input table with production settings.

The data directory contains `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from coursecast.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    ngram_lm,
    sentence_pieces,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)
from coursecast.sources.schemas import Table
from coursecast.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_COUNT_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return spark.read.parquet(table_path(spark, data_dir, Table(name, {})))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `name` in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            "Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of tokenizers."
        )
    return os.path.join(base_dir, name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark items in documents, verbatim or with different numbers, names and units."""
    docs_df, benchmark_df = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs_df, benchmark_df)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th vector ID, quantizing to steps of 1/256."""
    quantized_col = vector_search.quantize(col("embedding"), 256).alias("embedding")
    vectors_df = load(spark, data_dir, "embeddings").select("vec_id", quantized_col)
    return vector_search.top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, exclude_self=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return ngram_lm.score_leave_one_out(load(spark, data_dir, "documents"))


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and flag whether they decode to the same text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode(load(spark, data_dir, "documents"), model_path)


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls_df: DataFrame
) -> DataFrame:
    """Allow or block each page using `URL_RULES` or a model trained on (`url`, `blocked`) rows."""
    classifier = url_filter.train_url_classifier(labelled_urls_df)
    return url_filter.classify_urls(
        load(spark, data_dir, "pages"), classifier, URL_RULES
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, holding out one of five folds of the labels."""
    train_labels_df = load(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return toxicity.train_toxicity(load(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Use `held_out` rows to evaluate on unseen text."""
    model = toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(load(spark, data_dir, "documents"), model).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(load(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    path = tokenizer_path(TOKEN_COUNT_TOKENIZER, tokenizer_dir)
    counts_df = token_counts.count_tokens(load(spark, data_dir, "documents"), path)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    settings = near_dedup.MinHashSettings(shingle_words=4)
    return near_dedup.near_duplicate_components(
        load(spark, data_dir, "documents"), settings
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of four folds (`held_out`) from training."""
    docs_df = load(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = language_id.train_language_model(docs_df.filter(~is_held_out))
    predictions_df = language_id.identify_languages(docs_df, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for whether `doc_id` hashes to `fold`. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
