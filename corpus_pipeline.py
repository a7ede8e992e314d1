"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input schema, including
extra columns. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, when

from isohyet.llm.decontamination import with_benchmark_matches
from isohyet.llm.packing import pack_pieces
from isohyet.llm.quality_classifier import DocumentClassifier, with_quality_scores
from isohyet.llm.repeats import with_repeated_words_removed
from isohyet.llm.rows import unwrap_rows, wrap_rows
from isohyet.llm.simhash import drop_near_duplicates
from isohyet.llm.tables import read_table
from isohyet.llm.token_pieces import tokenize_into_pieces
from isohyet.workspace import materialize_columnar


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects based on their text, source and language.

    Null text is scored as empty text, and duplicate rows get the same result. Without labels, all rows are kept.
    """
    classifier = DocumentClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    log_odds = classifier.log_odds("row.text")
    host = col("row.source")
    path = col("row.lang")
    return unwrap_rows(
        with_quality_scores(
            wrap_rows(docs), log_odds, classifier.base_rate, host, path
        ).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group.

    Null and empty texts form a single group. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 50 or more words that occurs more than once, and update ``n_chars``.

    Documents that become empty are dropped. Documents without repeats, including null and empty ones, are unchanged.
    """
    deduped_df = with_repeated_words_removed(_wrap_with_id_and_text(docs))
    is_unchanged = size("spans") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("kept_text"))
    return unwrap_rows(
        deduped_df.filter(is_unchanged | (col("kept_text") != "")),
        text=col("kept_text"),
        n_chars=n_chars,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts never match."""
    matches_df = with_benchmark_matches(
        _wrap_with_id_and_text(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(matches_df.filter(size("matches") == 0), text=col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ``ids``, sequence and offset. Null or empty text becomes a single end token."""
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columnar(stage(spark, docs, sf_dir))
    return docs


def _wrap_with_id_and_text(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output columns cannot overwrite them.

    The text is moved out of the struct rather than copied, to avoid shuffling it twice. The caller must restore it.
    """
    wrapped_df = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    return wrapped_df.withColumn("row", col("row").withField("text", lit("")))
