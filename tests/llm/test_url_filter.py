"""Test URL rules on handwritten cases and the classifier on held-out URLs (all synthetic)."""

import random

from coursecast.llm.queries import URL_RULES
from coursecast.llm.url_filter import (
    Rule,
    UrlClassifier,
    classify_urls,
    train_url_classifier,
)
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

LONG_PATH = "/" + "é" * 200_000

URL_RULE_CASES = {
    "http://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/#top": ("example.net", "/EN/", "net/", "block"),
    "ftp://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "https://net/": ("net", "/", "net/", "block"),
    "https://example.net?/": ("example.net", "", None, "allow"),
    "https://example.com/de/x://org/": (
        "example.com",
        "/de/x://org/",
        "example.com/de/",
        "block",
    ),
    "https://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
    "https://magnet/": ("magnet", "/", None, "allow"),
    "https://a.net:80/": ("a.net:80", "/", None, "allow"),
    f"https://a.net{LONG_PATH}": ("a.net", LONG_PATH, "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "url string, blocked boolean")
    )


def random_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        host, path = rng.choices(
            ["news", "wiki", "shop", "recipes", "casino", "lottery"], k=2
        )
        url = f"https://{host}{rng.randrange(999)}.test/{path}/{rng.randrange(9999)}"
        yield url, host == "casino" or path == "lottery"


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(URL_RULE_CASES)), UrlClassifier(None), URL_RULES
    )
    expected = [
        (page_id, *fields) for page_id, fields in enumerate(URL_RULE_CASES.values())
    ]
    assert_rows(classified_df.drop("block_probability"), expected)


def test_rule_tie_breaking_and_duplicate_rows(spark):
    rules = [
        Rule("allow", "test", "/ab"),
        Rule("allow", "a.test"),
        Rule("block", "a.test"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [(None, "x://a.test/ab")] * 2), UrlClassifier(None), rules
    )
    assert_rows(
        classified_df.select("page_id", "rule", "verdict"),
        [(None, "a.test/", "block")] * 2,
    )


def test_classifier_distinguishes_host_from_path_on_held_out_urls(spark):
    train_rows = [*random_urls(1, 600), (None, True), ("https://casino.test/", None)]
    classifier = train_url_classifier(make_labelled_df(spark, train_rows))
    urls, labels = zip(*random_urls(2, 300))
    classified_df = classify_urls(
        make_pages_df(spark, enumerate([*urls, *URL_RULE_CASES])), classifier
    )
    verdicts = dict(collect_rows(classified_df.select("page_id", "verdict")))
    assert len(verdicts) == 300 + len(URL_RULE_CASES)
    assert (
        sum((verdicts[n] == "block") == label for n, label in enumerate(labels)) >= 297
    )
    assert classify_urls(make_pages_df(spark, []), classifier).isEmpty()


def test_empty_or_single_class_training_set(spark):
    assert train_url_classifier(make_labelled_df(spark, [])) == UrlClassifier(None, 0.0)
    block_all_classifier = train_url_classifier(
        make_labelled_df(spark, [("x://a.test/", True)])
    )
    assert (
        classify_urls(make_pages_df(spark, [(1, "x://b.test/")]), block_all_classifier)
        .first()
        .verdict
        == "block"
    )
