"""Batch jobs that apply each operator to a full stored table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, regexp_extract

from isohyet.llm.decontamination import with_benchmark_matches
from isohyet.llm.main_text import main_text
from isohyet.llm.packing import pack_pieces
from isohyet.llm.quality_classifier import DocumentClassifier, with_quality_scores
from isohyet.llm.quality_rules import QualityRules
from isohyet.llm.repeats import repeated_word_counts, with_repeats_removed
from isohyet.llm.rows import document_key
from isohyet.llm.segmentation import UnigramModel
from isohyet.llm.simhash import near_duplicate_groups
from isohyet.llm.tables import read_table
from isohyet.llm.token_pieces import tokenize_into_pieces
from isohyet.llm.toxicity import ToxicityLexicon
from isohyet.llm.url_filter import SITE_WORDS, UNWANTED_WORDS, Rule, UrlClassifier
from isohyet.llm.warc import WarcCollection
from isohyet.workspace import resolve_job_folder, materialize_columnar

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# DuckDB reference query for the expected output of archive_pages.
ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack their pieces into 2,048-token sequences, with a checksum per piece."""
    pieces_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to the words in its host and path.

    Hostnames are segmented into words with a unigram model fitted on the page titles.
    """
    pages_df = read_table(spark, data_dir, "pages")
    title = regexp_extract("html", r"(?i)<title[^<>]*>([^<]*)", 1)
    classifier = UrlClassifier.fit(
        pages_df, UnigramModel.fit(pages_df, title, UNWANTED_WORDS | SITE_WORDS)
    )
    return classifier.judge(pages_df.select("page_id", "url"), URL_RULES).drop("url")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether it is kept.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    documents_df = read_table(spark, data_dir, "documents")
    classifier = DocumentClassifier.fit(
        documents_df, read_table(spark, data_dir, "labels")
    )
    log_odds = classifier.log_odds("text").alias("odds")
    features_df = materialize_columnar(
        documents_df.select("doc_id", "source", "lang", log_odds)
    )
    scored_df = with_quality_scores(
        features_df,
        col("odds"),
        classifier.base_rate,
        host=col("source"),
        path=col("lang"),
    )
    return scored_df.select(
        "doc_id", "score", "kept", "document_score", "host_prior", "path_prior"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC archives, then read the records back and return their metadata."""
    collection = WarcCollection(
        spark, resolve_job_folder(spark, "archive_pages", output_dir)
    )
    records_df = collection.read(collection.write(read_table(spark, data_dir, "pages")))
    return records_df.selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the fixed rules and resemble those labeled high quality."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    return (
        QualityRules.fit(documents_df, positive_labels_df)
        .judge(documents_df)
        .drop("text")
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_benchmark_matches(
        documents_df, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.containment), 0) AS containment",
        "matches",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and return per-document statistics.

    A passage with short words or different line wrapping can repeat without 400 identical bytes, so
    ``n_repeated_words`` also counts the input words that belong to a repeated 50-word sequence.
    """
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    word_stats_df = repeated_word_counts(documents_df)
    deduped_df = with_repeats_removed(documents_df).withColumn("key", document_key())
    byte_stats_df = deduped_df.selectExpr(
        "key",
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "coalesce(octet_length(text), 0L) - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return (
        byte_stats_df.join(word_stats_df, "key", "left")
        .drop("key")
        .fillna({"n_repeated_words": 0})
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a lexicon fitted with one fifth of the labels held out."""
    documents_df = read_table(spark, data_dir, "documents")
    lexicon = ToxicityLexicon().refit(
        documents_df, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored_df = documents_df.select(
        "doc_id", _is_held_out().alias("held_out"), lexicon.judge("text").alias("found")
    )
    return scored_df.selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "found.terms",
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, ads, comments and markup."""
    articles_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return articles_df.withColumn("n_chars", length("text").cast("bigint"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
