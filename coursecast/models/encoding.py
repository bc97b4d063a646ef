"""Encode model inputs as feature vectors: scaled numeric features, then one-hot indicators.

MLlib's built-in transformers would produce a different matrix: they scale by the sample standard
deviation, and drop a column's last category instead of its first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    transform,
)

from coursecast.models.inputs import (
    NUMERIC_COLUMNS,
    SCALED_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
)
from coursecast.operators.ordering import with_rank
from coursecast.sources.tables import create_local_df

SCALER_SCHEMA = (
    "feature string, train_rows bigint, train_mean double, train_scale double"
)
FEATURES_SCHEMA = "position int, feature string, is_scaled boolean"

# Up to this many features, copying a dense vector is cheaper than re-encoding the row.
DENSE_FEATURES = 256


def feature_vocabulary(inputs: DataFrame) -> DataFrame:
    """Return the distinct values of each categorical column, with their one-hot feature names.

    Each column's first value `is_dropped` as the reference category, since the others imply it.
    """
    value_counts = (
        inputs.unpivot([], list(CATEGORICAL_COLUMNS), "column_name", "column_value")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("course_count"))
    )
    ranked = with_rank(value_counts, "place", ["column_value"], within=["column_name"])
    return ranked.selectExpr(
        "column_name",
        "column_value",
        "concat(column_name, '_', column_value) AS feature",
        "place = 1 AS is_dropped",
        "course_count",
    )


def scaler_statistics(train_df: DataFrame) -> DataFrame:
    """Compute each scaled column's mean and population stddev. Constant columns get scale 1."""
    # Averaging equal values can introduce rounding error, so use a constant's value as its mean.
    statistics = ", ".join(
        f"""struct('{name}' AS feature, count(*) AS train_rows,
            if(min({name}) = max({name}), min({name}), avg({name})) AS train_mean,
            if(min({name}) = max({name}), 1D, stddev_pop({name})) AS train_scale)"""
        for name in SCALED_NUMERIC_COLUMNS
    )
    return train_df.selectExpr(f"inline(array({statistics}))")


def fetch_indicators(vocabulary: DataFrame) -> dict[str, tuple[str, ...]]:
    """Collect the sorted values of each categorical column that get a one-hot feature."""
    rows = sorted(
        vocabulary.filter("NOT is_dropped")[["column_name", "column_value"]].collect()
    )
    return {
        name: tuple(r.column_value for r in rows if r.column_name == name)
        for name in CATEGORICAL_COLUMNS
    }


def fetch_scaling(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the mean and scale of each scaled column."""
    return {row.feature: (row.train_mean, row.train_scale) for row in scaler.collect()}


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted preprocessing, shared by training and scoring to prevent training/serving skew."""

    scaling: Mapping[str, tuple[float, float]]
    indicators: Mapping[str, Sequence[str]]

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in the vector order produced by `encode`."""
        one_hot = (
            f"{name}_{value}"
            for name in CATEGORICAL_COLUMNS
            for value in self.indicators[name]
        )
        return [*NUMERIC_COLUMNS, *one_hot]

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's position in `features`, its name, and whether it is scaled."""
        rows = (
            (i, name, name in self.scaling) for i, name in enumerate(self.feature_names)
        )
        return create_local_df(spark, rows, FEATURES_SCHEMA)

    def encode(self, inputs: DataFrame, missing: float = math.nan) -> DataFrame:
        """Add `features`, a compactly stored vector with at most 19 non-zero entries.

        Null numeric values are filled with `missing`. Null, dropped or unseen categories are
        encoded as all zeros.
        """
        means, scales = (
            lit(list(values)).cast("array<double>")
            for values in zip(
                *(self.scaling.get(name, (0.0, 1.0)) for name in NUMERIC_COLUMNS)
            )
        )
        # A lambda also keeps this step out of whole-stage code generation, which would fuse
        # it with adjacent operators into one method too large for the JVM to compile.
        scaled = transform(
            array(*NUMERIC_COLUMNS),
            lambda x, i: coalesce((x - means[i]) / scales[i], lit(missing)),
        )
        if not any(self.indicators.values()):
            return inputs.withColumn("features", array_to_vector(scaled))
        metadata = {"ml_attr": {"num_attrs": len(NUMERIC_COLUMNS)}}
        prepared = inputs.select(
            "*",
            array_to_vector(scaled).alias("numbers", metadata=metadata),
            array(
                *(expr(f"concat('{name}_', {name})") for name in CATEGORICAL_COLUMNS)
            ).alias("texts"),
        )
        assembler = VectorAssembler(
            inputCols=["numbers", "one_hot"],
            outputCol="assembled",
            handleInvalid="keep",
        )
        assembled = assembler.transform(self._one_hot.transform(prepared))
        metadata = {"ml_attr": {"num_attrs": len(self.feature_names)}}
        features = col("assembled").alias("features", metadata=metadata)
        return assembled.select(*inputs.columns, features)

    def encode_each(
        self, inputs: DataFrame, number: str, values_col: str, missing: float = math.nan
    ) -> DataFrame:
        """Explode the array `values_col` into the numeric column `number` and `encode` each row.

        The other inputs do not change, so they are encoded once per input row unless there are
        more than `DENSE_FEATURES` features.
        """
        n_features = len(self.feature_names)
        feature_index = NUMERIC_COLUMNS.index(number)
        if n_features > DENSE_FEATURES:
            return self.encode(inputs.withColumn(number, explode(values_col)), missing)
        encoded = self.encode(inputs, missing)
        encoded = encoded.withColumn("features", vector_to_array(col("features")))
        mean, scale = self.scaling.get(number, (0.0, 1.0))
        feature_array = concat(
            F.slice("features", 1, feature_index),
            array(coalesce((col(number) - mean) / scale, lit(missing))),
            F.slice("features", feature_index + 2, n_features),
        )
        metadata = {"ml_attr": {"num_attrs": n_features}}
        features = array_to_vector(feature_array).alias("features", metadata=metadata)
        return encoded.withColumn(number, explode(values_col)).select(
            *inputs.columns, features
        )

    def itemize(self, encoded: DataFrame) -> DataFrame:
        """Explode `features` into one row per `feature` and `feature_value`, including zeros."""
        # The arrays are never empty; the outer explode avoids building each twice to check that.
        exploded = posexplode_outer(vector_to_array(col("features"))).alias(
            "position", "value"
        )
        name_lookup = broadcast(
            self.feature_table(encoded.sparkSession).drop("is_scaled")
        )
        joined = encoded.select("*", exploded).join(name_lookup, "position", "left")
        result = joined.withColumn("feature_value", expr("nanvl(value, NULL)"))
        return result.drop("features", "position", "value")

    @cached_property
    def _one_hot(self) -> CountVectorizerModel:
        names = self.feature_names[len(NUMERIC_COLUMNS) :]
        return CountVectorizerModel.from_vocabulary(names, "texts", "one_hot")
