"""Convert raw documents into token ids for language model training.

The pipeline removes toxic documents, duplicate lines, near-duplicate documents and documents with
benchmark contamination, then tokenizes the rest. Each stage takes a session, the previous stage's
output, and the data directory containing `documents`, `labels` and `benchmark`. Every stage except
the last preserves all columns.

Null and empty texts are scored at the toxicity base rate and pass all other stages. Texts are
never truncated, and empty input produces empty output. Deduplication keeps the first occurrence of
a line or document, collapses rows that share an id, and never treats null-id rows as duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from coursecast.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    queries,
    sentence_pieces,
    toxicity,
)
from coursecast.llm.frames import materialize
from coursecast.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become empty."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, queries.load(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify the round trip."""
    return sentence_pieces.encode(docs, queries.tokenizer_path(queries.PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared work directory."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run_pipeline(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
