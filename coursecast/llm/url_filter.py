"""URL filtering with allow/block rules and a trained classifier as the fallback.

The classifier is a logistic regression on the hashed character n-grams of host and path.
Classification runs as a projection in the JVM, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from coursecast.llm.frames import materialize

NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as `example.org/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or a `constant` probability if training lacked a class."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0

    def with_probability(self, urls: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.regression is None:
            return urls.withColumn("block_probability", lit(self.constant))
        scored = self.regression.transform(
            _with_features(urls, self.regression.numFeatures)
        )
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*urls.columns, probability.alias("block_probability"))


def train_url_classifier(
    labelled_urls: DataFrame, n_features: int = 2**16, penalty: float = 1e-3
) -> UrlClassifier:
    """Fit the classifier on `url` and boolean `blocked` columns, with an L2 `penalty`.

    Rows with a null in either column are dropped, and the rest are deduplicated. If only one class
    remains, it is predicted for every URL. If no rows remain, every URL is allowed.
    """
    examples = labelled_urls.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    examples = materialize(examples.select(*_parse_host_and_path(), "label").distinct())
    block_rate = examples.agg(avg("label")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return UrlClassifier(None, block_rate)
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=40, tol=1e-4
    )
    return UrlClassifier(estimator.fit(_with_features(examples, n_features)))


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row of `page_id` and `url` as allowed or blocked.

    The output columns are `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability`.

    The host follows the first `://` and has A-Z lower-cased; the path ends before any `?` or `#`.
    Both are empty for a null URL or one without `://`, and are never truncated. The longest
    matching rule takes precedence; ties prefer the longer host, then a block rule. If no rule
    matches, a URL is blocked when its probability is at least `threshold`.

    Ids are passed through, so null or duplicate ids have no effect. Other columns are ignored.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
        )
    ]
    matched_rule = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    predicted_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return classifier.with_probability(
        pages.select("page_id", *_parse_host_and_path())
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], predicted_verdict).alias("verdict"),
        "block_probability",
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def _with_features(urls: DataFrame, n_features: int) -> DataFrame:
    """Add binary hashed n-gram `features`. Each n-gram is prefixed with `host` or `path`."""

    def extract_ngrams(col_name: str, length: int) -> Column:
        padded = concat(lit("^"), lower(col_name), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: concat(lit(col_name), ngram))

    all_ngrams = concat(
        *(extract_ngrams(name, n) for name in ("host", "path") for n in NGRAM_LENGTHS)
    )
    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(urls.withColumn("ngrams", all_ngrams))
