"""Salted joins and group aggregates for skewed keys.

Each key is split into as many salt buckets as there are shuffle partitions. The salt is a hash of a row
id, so it is deterministic across task retries. Only one summary row per salt bucket is shuffled by the
unsalted key. Both functions scan their large input twice, so pass a materialized table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

Aggregate = tuple[Callable[[str], Column], str]


def with_group_totals(
    df: DataFrame, key: str, row_id: Column | str, **aggregates: Aggregate
) -> DataFrame:
    """Add per-key aggregate columns to the rows with a non-null key, e.g. ``size=(F.sum, "bytes")``.

    Each aggregate function is also used to merge its own partial results, as sum, min and max can be.
    """
    salted_df = _add_salt(df, row_id)
    partial_df = salted_df.groupBy(key, "_salt").agg(
        *(func(column).alias(name) for name, (func, column) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    totals_df = partial_df.withColumns(
        {name: func(name).over(key_window) for name, (func, _) in aggregates.items()}
    )
    return salted_df.join(totals_df, [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, on a salted join key (``inner`` or ``left``)."""
    salted_df = _add_salt(df, row_id)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def _add_salt(df: DataFrame, row_id: Column | str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", pmod(xxhash64(row_id), lit(num_salts)).cast("int"))
