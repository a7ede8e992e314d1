"""Pearson correlation matrix over pairwise-complete observations.

Spark's ``corr`` handles one pair per aggregate, and a full matrix of them is far too wide for code
generation. Instead, each task computes partial moments for all pairs from its Arrow batches with a
few matrix products, and Spark merges the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isohyet.functions.sqltext import named, quoted, with_sql_columns
from isohyet.operators.reshaping import column_name_at, create_placeholder_rows


class _Moments(NamedTuple):
    """Square matrices whose entry (a, b) is a statistic of column a over the rows where a and b are both non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


_PER_COLUMN_STATS = ("mean", "squares", "low", "high")
_PARTIAL_SCHEMA = "a int, b int, n bigint, products double, " + ", ".join(
    f"{stat}_{side} double" for stat in _PER_COLUMN_STATS for side in "ab"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, pair_count, correlation)`` for every ordered pair of columns.

    The correlation is null if a pair has fewer than two complete rows, or if either column is constant over them.
    """
    num_columns = len(columns)
    numeric_df = df.selectExpr(*(f"double({quoted(name)})" for name in columns))
    all_pairs_df = create_placeholder_rows(df.sparkSession, num_columns).selectExpr(
        "position AS a", f"explode(sequence(0, {num_columns - 1})) AS b", "0L AS n"
    )
    partials_df = numeric_df.mapInArrow(
        _partition_moments, _PARTIAL_SCHEMA
    ).unionByName(all_pairs_df, allowMissingColumns=True)

    window = "OVER (PARTITION BY a, b)"
    mean_deltas = {
        f"drift_{s}": f"mean_{s} - try_divide(sum(n * mean_{s}) {window}, sum(n) {window})"
        for s in "ab"
    }
    agg_exprs = {
        "pair_count": "sum(n)",
        "products": "sum(products + n * drift_a * drift_b)",
        "norms": "sqrt(sum(squares_a + n * drift_a * drift_a)) * sqrt(sum(squares_b + n * drift_b * drift_b))",
        "both_vary": "min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
    }
    merged_df = (
        with_sql_columns(partials_df, mean_deltas)
        .groupBy("a", "b")
        .agg(*named(agg_exprs))
    )
    correlation_expr = """
        CASE WHEN both_vary AND norms > 0 AND NOT isnan(norms)
             THEN if(a = b, 1D, greatest(-1D, least(1D, products / norms))) END
    """
    name_cols = (column_name_at(columns, side).alias(f"column_{side}") for side in "ab")
    return merged_df.select(
        *name_cols, "pair_count", *named({"correlation": correlation_expr})
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial moments, with one row per column pair that has a complete observation in the partition."""
    batch_moments = (_batch_moments(batch) for batch in batches if batch.num_rows)
    first = next(batch_moments, None)
    if first is None:
        return
    moments = reduce(_merge_moments, batch_moments, first)
    a, b = np.nonzero(moments.n)
    partial_stats = {
        "a": a.astype(np.int32),
        "b": b.astype(np.int32),
        "n": moments.n[a, b].astype(np.int64),
        "products": (moments.products[a, b] + moments.products[b, a]) / 2,
    }
    for stat in _PER_COLUMN_STATS:
        matrix = getattr(moments, stat)
        partial_stats[f"{stat}_a"], partial_stats[f"{stat}_b"] = (
            matrix[a, b],
            matrix[b, a],
        )
    yield pa.RecordBatch.from_pydict(partial_stats)


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.vstack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = ~np.isnan(values)
    weights = is_valid.astype(float)
    # Mean-centre first to keep the sums small and avoid precision loss for large values such as air pressure.
    means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        weights.sum(axis=1, keepdims=True), 1
    )
    centred = np.where(is_valid, values - means, 0.0)

    n = weights @ weights.T
    offset = (centred @ weights.T) / np.maximum(n, 1)
    low, high = np.empty_like(n), np.empty_like(n)
    for col_index, row_mask in enumerate(is_valid):
        masked_values = values.compress(row_mask, axis=1)
        low[:, col_index] = np.fmin.reduce(masked_values, axis=1, initial=np.inf)
        high[:, col_index] = np.fmax.reduce(masked_values, axis=1, initial=-np.inf)
    squares = (centred * centred) @ weights.T - n * offset * offset
    products = centred @ centred.T - n * offset * offset.T
    return _Moments(n, means + offset, squares, products, low, high)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
        np.minimum(left.low, right.low),
        np.maximum(left.high, right.high),
    )
