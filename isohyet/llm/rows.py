"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, struct, xxhash64


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that the added temporary columns cannot collide with them."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and add the result columns, replacing any input columns with the same names."""
    names = wrapped_df.schema["row"].dataType.names
    input_columns = {name.lower(): col("row")[name].alias(name) for name in names}
    return wrapped_df.select(
        *(
            input_columns
            | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap an expensive column in a generator so that the optimiser does not recompute it for each filter on it."""
    return explode(array(column))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and ``text`` that distinguishes documents even with null or duplicate ids."""
    # Match the key's materialized type so that a join casts neither side and its shuffle can be reused.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def sample_labels(labels: DataFrame, label: Column | str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows of (``doc_id``, ``label``) by id hash, so the result can be broadcast.

    Rows with a null id or label are dropped, as are ids with conflicting labels.
    """
    valid_df = labels.select("doc_id", label).toDF("doc_id", "label").dropna()
    # Pre-filter to keep the top-k input small. The lowest hashes are all well below this threshold.
    max_hash = (
        min(2**64 * (2 * max_rows + 100) // max(valid_df.count(), 1), 2**64 - 1) - 2**63
    )
    valid_df = valid_df.filter(xxhash64("doc_id") <= max_hash)
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_df = label_range_df.filter("label = highest").select(
        "doc_id", col("label").cast("boolean")
    )
    return consistent_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label: Column | str, max_rows: int
) -> DataFrame:
    """Return ``text`` and boolean ``label`` for a :func:`sample_labels` sample, without shuffling the documents."""
    sample_df = broadcast(sample_labels(labels, label, max_rows))
    return (
        documents.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select("text", "label")
    )
