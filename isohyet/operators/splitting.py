"""Deterministic train/test splits that depend only on row ids, not on row order or partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from isohyet.functions.sqltext import quoted

SPLIT_COLUMN = "side"
TRAIN = "train"
TEST = "test"

# By default, 20% of the rows are held out using this seed.
TEST_FRACTION = 0.2
SEED = 42

# Number of hash bits resolved per pass when searching for an exact split's threshold.
_BITS_PER_PASS = 12


def split_by_hash(
    df: DataFrame, id_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side``, assigning approximately ``test_fraction`` of the rows to the test set.

    The assignment is based on the MD5 digest of ``<seed>:<id>``, so it is stable as the table
    grows and can be reproduced by other tools.
    """
    threshold = f"{math.floor(_validate_test_fraction(test_fraction) * 16**8):08x}"
    return _with_split_column(
        df, expr(f"md5('{int(seed)}:' || {quoted(id_col)}) < '{threshold}'")
    )


def split_exactly(
    df: DataFrame, id_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side``, assigning exactly ``ceil(test_fraction * n)`` of the n rows to the test set.

    ``id_col`` must contain unique integers. Their seeded 64-bit hashes are then also unique, and the rows
    with the lowest hashes are selected. The threshold is computed from counts, so no input rows are shuffled.
    """
    if dict(df.dtypes)[id_col] not in ("tinyint", "smallint", "int", "bigint"):
        raise TypeError(
            f"An exact split needs an integer row id, which {id_col} is not."
        )
    hash_expr = f"xxhash64({int(seed)}L, bigint({quoted(id_col)}))"
    threshold = _find_quantile_threshold(
        df.selectExpr(f"{hash_expr} AS draw"), _validate_test_fraction(test_fraction)
    )
    return _with_split_column(df, expr(f"{hash_expr} <= {threshold}L"))


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the rows assigned to the training set."""
    return df.filter(f"{SPLIT_COLUMN} = '{TRAIN}'")


def filter_test_split(df: DataFrame) -> DataFrame:
    """Return the rows assigned to the test set."""
    return df.filter(f"{SPLIT_COLUMN} = '{TEST}'")


def _find_quantile_threshold(hashes_df: DataFrame, fraction: Fraction) -> int:
    """Return a threshold such that exactly ``ceil(fraction * n)`` of the n hashes are at or below it.

    Uses radix selection: each pass counts the hashes by their next leading bits and keeps only the bucket
    containing the threshold, so it collects at most 2^12 counts. Five passes suffice for a trillion rows.
    """
    target_rank = None
    shift = 64
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        bucket_expr = f"shiftright(draw, {shift})"
        bucket_counts = sorted(hashes_df.groupBy(expr(bucket_expr)).count().collect())
        if not bucket_counts:
            return 0
        if target_rank is None:
            target_rank = math.ceil(fraction * sum(size for _, size in bucket_counts))
        for bucket, size in bucket_counts:
            if target_rank <= size:
                break
            target_rank -= size
        if target_rank == size:
            return ((bucket + 1) << shift) - 1
        if shift == 0:
            raise ValueError("An exact split needs unique row ids.")
        hashes_df = hashes_df.filter(f"{bucket_expr} = {bucket}L")


def _validate_test_fraction(test_fraction: float) -> Fraction:
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    return Fraction(str(test_fraction))


def _with_split_column(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn(SPLIT_COLUMN, when(is_test, TEST).otherwise(TRAIN))
