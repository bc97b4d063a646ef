"""Tests for detecting copies and variants of benchmark items. All questions are synthetic."""

import pytest

from coursecast.llm.decontamination import (
    TemplateSettings,
    drop_contaminated,
    find_contamination,
)
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)

WORD_PROBLEM_TEMPLATE = (
    "{a} walks {x} {unit} to the market and {b} walks {y} {unit} to the harbour. "
    "If {again} stops after {x_again} {unit}, how much farther than {pronoun} has {b} gone?"
)
ORIGINAL_SLOTS = {
    "a": "Alice",
    "b": "Bob",
    "x": "3",
    "y": "12.5",
    "unit": "miles",
    "pronoun": "her",
}
CHANGED_SLOTS = {
    "a": "Omar",
    "b": "Mei",
    "x": "seven",
    "y": "1,200",
    "unit": "km",
    "pronoun": "him",
}
ARITHMETIC_TEXT = "12 + 15 + 31 + 7 + 22 + 9 + 40 + 8 + 3 + 77 + 5 + 61 + 2 + 19"
SHORT_QUESTION = "Which river flows through the capital?"


def render_word_problem(**slots):
    return WORD_PROBLEM_TEMPLATE.format(
        **{"again": slots["a"], "x_again": slots["x"]} | slots
    )


BENCHMARK_ITEMS = [
    (2, render_word_problem(**ORIGINAL_SLOTS)),
    (1, render_word_problem(**ORIGINAL_SLOTS)),
    (3, ARITHMETIC_TEXT),
    (None, SHORT_QUESTION),
]
BENCHMARK_ITEMS += [(5, "to the market"), (6, None), (7, "")]

# Each case is a text and its expected best match: (item_id, coverage, reparameterised) or None.
CASES = {
    "exact": (
        f"Before. {render_word_problem(**ORIGINAL_SLOTS)} After.",
        (1, 1.0, False),
    ),
    "upper case": (
        render_word_problem(**ORIGINAL_SLOTS).upper().replace(" ", "!!\n"),
        (1, 1.0, False),
    ),
    "all slots changed": (render_word_problem(**CHANGED_SLOTS), (1, 1.0, True)),
    "units without a space": (
        render_word_problem(**CHANGED_SLOTS).replace("0 km", "0km"),
        (1, 1.0, True),
    ),
    "names exchanged": (
        render_word_problem(**ORIGINAL_SLOTS | {"a": "Bob", "b": "Alice"}),
        (1, 1.0, True),
    ),
    "lower case, new numbers": (
        render_word_problem(**ORIGINAL_SLOTS | {"x": "8"}).lower(),
        (1, 1.0, True),
    ),
    "two variants": (
        f"{render_word_problem(**CHANGED_SLOTS)} {render_word_problem(**CHANGED_SLOTS | {'a': 'Ida'})}",
        (1, 1.0, True),
    ),
    "at the end of a long text": (
        f"{LONG_TEXT} {render_word_problem(**CHANGED_SLOTS)}",
        (1, 1.0, True),
    ),
    "only numbers": (f"Add up {ARITHMETIC_TEXT}.", (3, 1.0, False)),
    "short item": (f"Quiz: {SHORT_QUESTION}", (None, 1.0, False)),
    "one name becomes two": (render_word_problem(**CHANGED_SLOTS, again="Ida"), None),
    "two names become one": (
        render_word_problem(**CHANGED_SLOTS | {"b": "Omar"}),
        None,
    ),
    "one number becomes two": (render_word_problem(**CHANGED_SLOTS, x_again="4"), None),
    "other numbers only": (" + ".join(map(str, range(100, 130))), None),
    "a short overlap": ("Alice walks 3 miles to the market and Bob is asleep", None),
    "half of a short item": ("Which river flows", None),
    "the other half": ("through the capital?", None),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return with_conflicting_columns(
        create_local_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, enumerate(text for text, _ in CASES.values()))


@pytest.fixture(scope="module")
def findings(docs, benchmark_items):
    return dict(zip(CASES, sorted(find_contamination(docs, benchmark_items).collect())))


@pytest.mark.parametrize("case", CASES)
def test_classifies_benchmark_variants(findings, case):
    row, expected = findings[case], CASES[case][1]
    assert (row.contaminated, row.n_items) == (bool(expected), bool(expected))
    assert (row.item_id, row.coverage, row.reparameterised) == (
        expected or (None, None, None)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_results_unchanged_with_saturated_filter_and_shuffle_join(
    docs, benchmark_items, findings
):
    actual = find_contamination(docs, benchmark_items, TemplateSettings(filter_bits=6))
    assert_rows(actual, findings.values())


def test_edge_case_rows_are_evaluated_independently(spark, benchmark_items):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, SHORT_QUESTION),
            (904, ARITHMETIC_TEXT),
            (8, ARITHMETIC_TEXT),
            (8, ARITHMETIC_TEXT),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark_items)
    assert clean_docs.dtypes == docs.dtypes
    assert_rows(clean_docs.select("doc_id", "text"), EDGE_CASE_ROWS)
    contaminated_docs = find_contamination(docs, benchmark_items).filter("contaminated")
    assert_rows(contaminated_docs.select("doc_id"), [(None,), (904,), (8,), (8,)])


def test_handles_empty_tables(docs, benchmark_items):
    assert find_contamination(docs.limit(0), benchmark_items).isEmpty()
    assert drop_contaminated(docs, benchmark_items.limit(0)).count() == len(CASES)
