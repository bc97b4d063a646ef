"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, md5, udf

from coursecast.llm import line_dedup
from coursecast.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.comparison import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    random_words,
)

CELLS = 2**12


def brute_force(rows, threshold="0.8"):
    seen, result, threshold = [], [], Fraction(threshold)
    for doc_id, text in sorted(rows):
        retained_lines, nonblank_count = [], 0
        for line in text.split("\n"):
            words = set(re.findall(r"[^ \t-\r]+", line.lower()))
            if not any(
                len(words & other) >= threshold * len(words | other) for other in seen
            ):
                retained_lines.append(line)
            if words:
                seen.append(words)
                nonblank_count += 1
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                nonblank_count,
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def generate_line_variants(seed):
    """Generate documents with varied line lengths and variants above and below the threshold."""
    rng, lines = random.Random(seed), []
    for length in (1, 2, 4, 5, 9, 10, 20, 45, 63, 64, 70, 130, 400):
        base = random_words(rng, length, 900)
        for _ in range(30):
            lines.append(
                " ".join(
                    apply_random_edits(rng, base, rng.randrange(2 + length // 2), 900)
                )
            )
    rng.shuffle(lines)
    return [
        (rng.getrandbits(40), "\n".join(lines[i : i + 5]))
        for i in range(0, len(lines), 5)
    ]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_removes_exactly_the_lines_matching_an_earlier_line(spark, threshold):
    rows = generate_line_variants(1)
    result_df = dedup_lines(make_documents_df(spark, rows), float(threshold), CELLS)
    assert_rows(result_df, brute_force(rows, threshold))


@pytest.mark.usefixtures("nothing_is_small")
def test_result_is_independent_of_token_ranking(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_COUNT", 2048)
    rows = generate_line_variants(2)
    assert_rows(
        dedup_lines(make_documents_df(spark, rows), rarity_cells=12), brute_force(rows)
    )


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, monkeypatch):
    base = " ".join(f"w{n}" for n in range(30))
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    docs_df = make_documents_df(spark, [(n, f"{base} own{n}") for n in range(2000)])
    assert_rows(
        drop_repeated_lines(docs_df, rarity_cells=CELLS).select("doc_id"), [(0,)]
    )
    assert sum(pair_counts) < 40 * 2000


def test_edge_case_rows(spark):
    extra_rows = [
        (5, f"{LONG_TEXT} more\n\nB a\r\n \na\tb a"),
        (6, "lesser"),
        (6, "the greater text"),
    ]
    result_df = dedup_lines(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows, (None, "a b")]),
        rarity_cells=CELLS,
    )
    assert_rows(
        result_df,
        [
            (5, f"{LONG_TEXT} more\n\nB a\r\n ", 3, 1),
            (6, "the greater text", 1, 0),
            *((*row, 0, 0) for row in EDGE_CASE_ROWS[:3]),
            *((*row, 1, 0) for row in EDGE_CASE_ROWS[3:5]),
            (None, "a row that has no id", 1, 0),
            (None, "a b", 1, 0),
            (None, None, 0, 0),
            (-(2**63), "lowest", 1, 0),
            (2**63 - 1, "", 1, 1),
        ],
    )


def test_drop_repeated_lines_preserves_schema(spark):
    rows = [(1, "a b\nc"), (2, "c\n"), (3, "b a\nnew"), (4, None), (5, "")]
    docs_df = make_documents_df(spark, rows).withColumn("n_chars", lit(99))
    deduped_df = drop_repeated_lines(docs_df, rarity_cells=CELLS)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, "a b\nc", 99), (3, "new", 3), (4, None, 99), (5, "", 99)]
    assert_rows(
        deduped_df.select("doc_id", "text", "n_chars", "kept"),
        [(*r, "extra") for r in expected],
    )


def test_empty_input_runs_without_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    assert materialize_spy(
        dedup_lines(make_documents_df(spark, []), rarity_cells=CELLS)
    ).isEmpty()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_postings_are_shuffled_in_disjoint_batches_without_losing_matches(
    spark, monkeypatch
):
    tokens_per_batch = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "rest" in df.columns:
            tokens_per_batch.append({row.token for row in materialized_df.collect()})
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    rows = [(n, f"a{n} b{n} c{n} d{n}\na{n} b{n} c{n} d{n} e{n}") for n in range(40)]
    assert_rows(
        dedup_lines(make_documents_df(spark, rows), rarity_cells=CELLS),
        brute_force(rows),
    )
    first, second = tokens_per_batch
    assert first and second and first.isdisjoint(second)


def test_lines_without_candidates_are_tokenized_once(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_normalize = line_dedup._normalised

    @udf("string")
    def count_calls(line):
        call_count.add(1)
        return line

    monkeypatch.setattr(
        line_dedup, "_normalised", lambda line: count_calls(original_normalize(line))
    )
    rows = [(n, f"a{n} b{n} c{n}\nd{n} e{n}") for n in range(20)]
    assert_rows(
        dedup_lines(make_documents_df(spark, rows), rarity_cells=CELLS),
        brute_force(rows),
    )
    assert call_count.value == 40


def test_hash_collisions_do_not_cause_false_matches(spark):
    words_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("word"))
    words_by_hash_df = words_df.groupBy(F.hash("word")).agg(
        collect_list("word").alias("words")
    )
    x, y = words_by_hash_df.where("size(words) = 2").first().words
    lines = [
        x,
        y,
        f"a b c {x}",
        f"a b c {y}",
        f"d e {x} {y}",
        f"{y} {x} d e f",
        f"{y} E {x} D",
    ]
    rows = list(enumerate(lines))
    expected = brute_force(rows)
    assert [removed for *_, removed in expected] == [0, 0, 0, 0, 0, 1, 1]
    assert_rows(
        dedup_lines(make_documents_df(spark, rows), rarity_cells=CELLS), expected
    )


@pytest.fixture(scope="module")
def stored_steps(spark):
    """Capture the intermediate DataFrames materialized while deduplicating a few similar lines."""
    intermediate_dfs = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        intermediate_dfs.append(df)
        return original_materialize(df)

    rows = [(n, f"a b c d e f g h i own{n}") for n in range(10)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(line_dedup, "materialize", materialize_spy)
        assert_rows(
            dedup_lines(make_documents_df(spark, rows), rarity_cells=CELLS),
            brute_force(rows),
        )
    return intermediate_dfs


def plan_text(dfs):
    return "".join(df._jdf.queryExecution().optimizedPlan().toString() for df in dfs)


def test_token_count_aggregation_directly_follows_explode(stored_steps):
    plan_pattern = (
        r"Aggregate .*count\(1\).*\n(.*Project .*\n)*.*Generate explode\(hashes"
    )
    assert re.search(plan_pattern, plan_text(stored_steps))


def test_posting_columns_are_non_nullable(stored_steps):
    fields = [
        field for df in stored_steps if "rest" in df.columns for field in df.schema
    ]
    assert fields and not any(field.nullable for field in fields)


def test_candidate_verification_uses_left_semi_join(stored_steps):
    assert re.findall(r"Join (\w+),.*array_intersect", plan_text(stored_steps)) == [
        "LeftSemi"
    ]


def test_splits_only_on_ascii_whitespace_and_ignores_empty_tokens(spark):
    lines = ["a b", "a b\r", "b\va", "😀 é", "É\f😀", "a\x01b", "a\xa0b", "a b\u2028"]
    lines += [" c  d e f ", " c  d e g ", "c d  e f h "]
    rows = list(enumerate(lines))
    expected = brute_force(rows)
    assert [removed for *_, removed in expected] == [0, 1, 1, 0, 1, 0, 0, 0, 0, 0, 1]
    assert_rows(
        dedup_lines(make_documents_df(spark, rows), rarity_cells=CELLS), expected
    )


def test_input_without_size_statistics(spark):
    rows = [(1, "a b"), (2, "b a\nc")]
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), ["doc_id", "text"]
    )
    assert_rows(dedup_lines(docs_df, rarity_cells=CELLS), brute_force(rows))
