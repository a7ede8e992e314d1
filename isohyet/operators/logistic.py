"""Class-balanced binary logistic regression using MLlib.

The objective is the class-weighted sum of logistic losses plus ``penalty / 2`` times the sum of
squared coefficients. The intercept is not regularized and the features are not standardized.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from isohyet.functions.sqltext import double_literal, named, quoted
from isohyet.workspace import raised_setting

INTERCEPT = "intercept"
L2_PENALTY = 1.0

# Approximate size of the partition of MLlib's cached training matrix that each task reads per iteration.
MATRIX_BYTES_PER_TASK = 96 << 20

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6

# MLlib divides each feature by its standard deviation, so a feature that varies only by floating-point noise
# stalls the solver at an all-zero model. Adding and subtracting this value rounds off differences below 1e-10.
_ROUNDING_SCALE = "1e6"

_COEFFICIENTS_SCHEMA = pa.schema(
    {"feature": pa.string(), "flag_position": pa.int32(), "coefficient": pa.float64()}
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model that scores batch or streaming DataFrames with a native column expression.

    ``coefficients`` apply to numeric columns or SQL expressions. ``flag_coefficients`` apply to the
    elements of one-hot encoded array columns.
    """

    coefficients: Mapping[str, float]
    flag_coefficients: Mapping[str, Sequence[float]]
    intercept: float

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        one_hot_terms = (
            f"array({', '.join(map(double_literal, [0, *weights]))})[int(array_position({quoted(name)}, 1D))]"
            for name, weights in self.flag_coefficients.items()
        )
        offset = " + ".join([double_literal(self.intercept), *one_hot_terms])
        return logistic_probability(
            list(self.coefficients),
            [*map(double_literal, self.coefficients.values())],
            offset,
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, flag_position, coefficient)`` for each feature, each one-hot element and the intercept."""
        terms = [
            *((name, None, weight) for name, weight in self.coefficients.items()),
            *(
                (name, *indexed_weight)
                for name, weights in self.flag_coefficients.items()
                for indexed_weight in enumerate(weights)
            ),
            (INTERCEPT, None, self.intercept),
        ]
        return spark.createDataFrame(
            pa.table(list(zip(*terms, strict=True)), schema=_COEFFICIENTS_SCHEMA)
        )


def logistic_probability(
    features: Sequence[str], coefficients: Sequence[str], intercept: str
) -> Column:
    """Apply the sigmoid to a linear predictor whose features, coefficients and intercept are SQL expressions."""
    products = [
        f"({feature}) * {weight}"
        for feature, weight in zip(features, coefficients, strict=True)
    ]
    return F.expr(f"1 / (1 + exp(-({' + '.join([intercept, *products])})))")


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``(label_col, row_count, class_weight)``, with weights that give every class the same total weight."""
    counts_df = df.groupBy(label_col).agg(count("*").alias("row_count"))
    avg_class_size = counts_df.agg(avg("row_count")).scalar()
    return counts_df.withColumn("class_weight", avg_class_size / col("row_count"))


def fit_balanced(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    one_hot_sizes: Mapping[str, int] | None = None,
    penalty: float = L2_PENALTY,
) -> LogisticModel:
    """Fit a model on feature columns or SQL expressions and a 0/1 label. Both classes must be present.

    ``one_hot_sizes`` maps additional one-hot encoded array columns to their lengths.
    MLlib reads ``df`` twice and serializes its lineage on every iteration, so pass a materialized table.
    The scan is partitioned by the in-memory size of the training data, which is many times its size on disk.
    """
    class_stats = {row[label_col]: row for row in class_weights(df, label_col).take(3)}
    if set(class_stats) != {0, 1}:
        raise ValueError(
            f"Training needs rows of both classes, 0 and 1, but {label_col} has {list(class_stats)}."
        )

    weight = when(col(label_col) == 1, class_stats[1].class_weight).otherwise(
        class_stats[0].class_weight
    )
    feature_exprs = {
        f"_{index}": f"({expr}) + {_ROUNDING_SCALE} - {_ROUNDING_SCALE}"
        for index, expr in enumerate(features)
    }
    vector_sizes = {name: size for name, size in (one_hot_sizes or {}).items() if size}
    # Set the vector sizes in metadata so VectorAssembler does not have to infer them from the first row.
    vectors = [
        array_to_vector(name).alias(name, metadata={"ml_attr": {"num_attrs": n}})
        for name, n in vector_sizes.items()
    ]
    input_df = df.select(
        col(label_col).alias("label"),
        weight.alias("weight"),
        *named(feature_exprs),
        *vectors,
    )
    train_df = VectorAssembler(
        inputCols=[*feature_exprs, *vector_sizes], outputCol="features"
    ).transform(input_df)
    row_count = sum(row.row_count for row in class_stats.values())
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        # MLlib averages the losses whereas our objective sums them, and the weights sum to the row count.
        regParam=penalty / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    spark = df.sparkSession
    matrix_bytes = 8 * row_count * (2 + len(feature_exprs) + sum(vector_sizes.values()))
    num_partitions = max(
        math.ceil(matrix_bytes / MATRIX_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    with raised_setting(spark, "spark.sql.files.minPartitionNum", num_partitions):
        model = estimator.fit(train_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The model did not converge in {_MAX_ITERATIONS} iterations."
        )
    coef_iter = iter(model.coefficients.toArray().tolist())
    feature_coefs = {feature: next(coef_iter) for feature in features}
    return LogisticModel(
        feature_coefs,
        {name: list(islice(coef_iter, n)) for name, n in vector_sizes.items()},
        model.intercept,
    )
