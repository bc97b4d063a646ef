"""Test the pipeline end to end on synthetic cases, and queries against their SQL equivalents."""

import random

import pytest

import corpus_pipeline
from coursecast.llm import queries, queries_sql
from coursecast.llm.frames import materialize
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words


def write_pipeline_inputs(spark, input_dir, doc_rows, label_rows, benchmark_rows):
    make_documents_df(spark, doc_rows).write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels"
    )
    create_local_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark"
    )
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # Synthetic data: "zorg" is a placeholder for an insult.
    rng = random.Random(1)
    words = {n: random_words(rng, 60) for n in range(120)}
    texts = {
        n: " ".join(doc_words + ["zorg"] * (n % 6 == 5))
        for n, doc_words in words.items()
    }
    texts[200] = texts[0]
    texts[201] = f"{texts[1]}\na line of its own"
    texts[202] = "\n".join(" ".join(words[2][i : i + 10]) for i in range(0, 60, 10))
    label_rows = [(n, int(n % 6 == 5)) for n in range(100)]
    benchmark_rows = [(1, " ".join(words[3][20:45]))]
    input_dir = write_pipeline_inputs(
        spark, tmp_path, [*texts.items(), *EDGE_CASE_ROWS], label_rows, benchmark_rows
    )

    docs_df = source_df = queries.load(spark, input_dir, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage_input_df, docs_df = docs_df, materialize(stage(spark, docs_df, input_dir))
        removed_ids[name] = {
            n
            for (n,) in collect_rows(
                stage_input_df.select("doc_id").subtract(docs_df[["doc_id"]])
            )
        }
    assert removed_ids == {
        "toxicity": set(range(5, 120, 6)),
        "line_dedup": {200},
        "near_dedup": {202},
        "decontamination": {3},
        "sentencepiece": set(),
    }
    assert_rows(
        stage_input_df.filter("doc_id = 201").select("text"), [("a line of its own",)]
    )
    assert docs_df.filter("round_trip").count() == stage_input_df.count()


def test_empty_inputs_produce_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_pipeline_inputs(spark, tmp_path, [], [], [])
    )
    assert (
        result_df.columns == ["doc_id", "ids", "n_pieces", "round_trip"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL, id="vectors"
        ),
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL, id="duplicates"
        ),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
