"""Joins between a large, skewed fact table and a dimension table of any size."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from isohyet.functions.sqltext import named, quoted, quoted_list
from isohyet.workspace import materialize

# Spark's 10 MB default is meant for size estimates from compressed files; this module measures in-memory size.
_DEFAULT_BROADCAST_LIMIT = "64m"

# Maximum size of a shuffled dimension partition that one task may hold in memory.
HASH_TABLE_BYTES = 64 << 20

# Hot keys are salted into buckets no larger than the average shuffle partition size divided by this value.
_SALT_BUCKETS_PER_PARTITION = 4


class Lookup:
    """A materialized dimension table of known size that can be joined to fact tables repeatedly.

    The dimension is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``
    (64 MB if unset), which avoids shuffling the fact table. Otherwise both sides are shuffled, and
    hot keys in the fact table are salted to spread them across tasks. Inner joins also salt hot keys
    in the dimension.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        unique_keys: bool = True,
        history: DataFrame | None = None,
        figures: Mapping[str, str] | None = None,
    ):
        """Materialize the dimension and measure its size.

        A stream cannot be counted in advance, so its hot keys are estimated from ``history``, a static
        table with the same key columns. ``figures`` are additional SQL aggregates over the dimension,
        computed in the same pass as its size.
        """
        spark = df.sparkSession
        self.keys = list(keys)
        self.rows = materialize(df)
        self.figures = self.rows.select(
            *named({"bytes": _size_sql(df.schema), **(figures or {})})
        ).collect()[0]
        self.is_broadcast = self.figures.bytes <= broadcast_limit(spark)
        self._history = history
        self._unique_keys = unique_keys
        # A shuffle hash join avoids sorting the fact table, but each task holds a dimension partition in memory.
        # Partitions are only guaranteed to be evenly sized when the keys are unique.
        partition_fits_in_memory = (
            unique_keys
            and self.figures.bytes <= HASH_TABLE_BYTES * _shuffle_partitions(spark)
        )
        self._strategy = "shuffle_hash" if partition_fits_in_memory else "merge"

    def attach(self, fact_df: DataFrame, row_id: str, how: str = "left") -> DataFrame:
        """Join the dimension to ``fact_df`` (``left`` or ``inner``). Hot keys are salted by ``row_id``."""
        if self.is_broadcast:
            return fact_df.join(broadcast(self.rows), self.keys, how)
        key_source_df = self._history if fact_df.isStreaming else fact_df
        if key_source_df is None:
            return fact_df.join(self.rows.hint(self._strategy), self.keys, how)
        return self._salted_join(
            fact_df, find_hot_keys(key_source_df, self.keys), row_id, how
        )

    def _salted_join(
        self, fact_df: DataFrame, hot_keys_df: DataFrame, row_id: str, how: str
    ) -> DataFrame:
        join_keys = [*self.keys, "_salt"]
        dim_df = self.rows
        if not self._unique_keys and how == "inner":
            dim_hot_keys_df = find_hot_keys(dim_df, self.keys)
            dim_columns_sql = quoted_list(dim_df.columns)
            dim_df, fact_df = self._split(
                dim_df, fact_df, dim_hot_keys_df, dim_columns_sql, "_share"
            )
            join_keys.append("_share")
        fact_df, dim_df = self._split(
            fact_df, dim_df, hot_keys_df, quoted(row_id), "_salt"
        )
        return fact_df.join(dim_df.hint(self._strategy), join_keys, how).drop(
            "_salt", "_share"
        )

    def _split(
        self,
        skewed_df: DataFrame,
        replicated_df: DataFrame,
        hot_keys_df: DataFrame,
        hash_input_sql: str,
        salt_col: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot keys in ``skewed_df`` and replicate their rows in ``replicated_df`` to every salt bucket."""

        def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            joined_df = df.withColumn("_key_hash", _key_hash(self.keys)).join(
                broadcast(hot_keys_df), "_key_hash", "left"
            )
            return joined_df.selectExpr(
                *map(quoted, df.columns), f"{salt_sql} AS {salt_col}"
            )

        # Use a hash instead of a random salt so that a retried task assigns each row to the same bucket.
        # Null keys never match, so they can go to any partition.
        row_hash = f"xxhash64({hash_input_sql})"
        has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in self.keys)
        return (
            with_salt(
                skewed_df,
                f"if({has_null_key}, {row_hash}, pmod({row_hash}, coalesce(_pieces, 1)))",
            ),
            with_salt(replicated_df, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"),
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of keys too frequent for one task, with the number of salt buckets each needs.

    Each hot key has more rows than fit in one bucket, so the result has fewer rows than the total
    bucket count regardless of table size, and is safe to broadcast.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * _shuffle_partitions(df.sparkSession)
    key_counts_df = materialize(df.groupBy(_key_hash(keys).alias("_key_hash")).count())
    total_rows = key_counts_df.agg(F.sum("count")).first()[0] or 1
    buckets_per_key = ceil(col("count") / total_rows * total_buckets).alias("_pieces")
    return materialize(
        key_counts_df.select("_key_hash", buckets_per_key).filter("_pieces > 1")
    )


def assert_unique_key_sql(result_sql: str, key: str, copies: str) -> str:
    """Build SQL that evaluates to ``result_sql``, or raises an error naming the duplicate key if ``copies`` exceeds 1."""
    error_sql = f"""raise_error(format_string('Key "%s" occurs more than once in a lookup', {quoted(key)}))"""
    return f"if({copies} > 1, {error_sql}, {result_sql})"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_LIMIT)
        .strip()
        .lower()
    )
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _size_sql(schema: StructType) -> str:
    """Build a SQL aggregate that estimates a table's size in bytes in Spark's row format."""
    size_exprs = [
        f"{8 * (len(schema) + 1)}L",
        *filter(None, map(_variable_size_sql, schema)),
    ]
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def _variable_size_sql(field: StructField) -> str | None:
    """Build SQL for the bytes a value uses beyond its 8-byte slot, or return None for fixed-width types."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8L * coalesce(array_size({name}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"coalesce(octet_length(to_json({name})), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({name}), 0)"
    return None


def _key_hash(keys: Sequence[str]) -> Column:
    return expr(f"xxhash64({quoted_list(keys)})")
