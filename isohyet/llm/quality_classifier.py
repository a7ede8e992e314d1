"""Document quality scoring with hierarchical empirical Bayes, combining text features with host and path priors.

A :class:`DocumentClassifier` scores each text independently. Its probabilities are then aggregated per host
and per path within a host. Each level is shrunk towards its parent, more strongly when it has few documents,
and the result replaces the global base rate as each document's prior.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from isohyet.llm.logit import fit_logit
from isohyet.llm.rows import (
    with_optimizer_barrier,
    sample_labelled_texts,
    unwrap_rows,
    wrap_rows,
)
from isohyet.llm.text import Words, byte_lookup_table, map_texts
from isohyet.operators.lookups import Lookup
from isohyet.workspace import materialize_columnar

MAX_LABELLED_DOCUMENTS = 100_000

_SENTENCE_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = [
    byte_lookup_table(string.ascii_uppercase.encode()),
    byte_lookup_table(string.digits.encode()),
    byte_lookup_table(_SENTENCE_PUNCTUATION),
    byte_lookup_table(
        string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION)
    ),
]
_FEATURE_COUNT = len(_BYTE_CLASSES) + 7
_L2_PENALTY = 0.01

# Shrinkage strength for a level with no variance beyond sampling noise: every site gets the parent level's prior.
_FULL_SHRINKAGE = 1e12
_MAX_PRIOR = 1 - 1e-6


@dataclass(frozen=True)
class DocumentClassifier:
    """A logistic regression on language-agnostic text features: case, symbols, repetition and lengths.

    ``base_rate`` is the fraction of high-quality documents in the training sample.
    """

    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED_DOCUMENTS,
    ) -> DocumentClassifier:
        """Train on ``labels.quality`` (1 is high quality) using at most ``max_labelled`` documents, sampled by hash.

        Null and conflicting labels are skipped. If none remain, every text gets a probability of 0.5.
        """
        examples_df = sample_labelled_texts(documents, labels, "quality", max_labelled)
        features_col = map_texts(
            "text", lambda texts: list(_extract_features(texts)), pa.list_(pa.float64())
        )
        # Deduplicate so that a text counts once, however many of its copies were labelled.
        sample = examples_df.select(features_col.alias("features"), "label").distinct()
        sample = (
            sample.orderBy(xxhash64("features"), "label").limit(max_labelled).toArrow()
        )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _FEATURE_COUNT)
        )
        targets = sample["label"].to_numpy().astype(float)
        weights = fit_logit(features, targets, np.zeros(_FEATURE_COUNT), _L2_PENALTY)
        return cls(weights, float((targets.sum() + 1) / (len(targets) + 2)))

    def log_odds(self, text: Column | str) -> Column:
        """Return the log-odds that a text is high quality. Null is treated as an empty string."""
        weights = self.weights
        return map_texts(
            text,
            lambda texts: (_extract_features(texts) * weights).sum(axis=1),
            pa.float64(),
        )


@dataclass(frozen=True)
class ShrinkageParams:
    """The overall fraction of high-quality documents, and each level's prior strength as a pseudo-count."""

    overall: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, hosts: DataFrame) -> ShrinkageParams:
        """Fit a nested beta-binomial model to the output of :func:`_aggregate_by_host` by the method of moments."""
        sums = hosts.selectExpr(
            "count(*) AS hosts",
            "sum(paths) AS paths",
            "sum(host_size) AS size",
            "sum(host_good) AS good",
            "sum(path_fit) AS path_fit",
            "sum(host_good * host_good / host_size) AS host_fit",
            "sum(path_squares / host_size) AS path_sizes_within",
            "sum(path_squares) AS path_squares",
            "sum(host_size * host_size) AS host_squares",
        ).collect()[0]
        if not sums.hosts:
            return cls(0.5, _FULL_SHRINKAGE, _FULL_SHRINKAGE)
        overall = (sums.good + 1) / (sums.size + 2)
        noise_var = overall * (1 - overall)

        def estimate_variance(excess: float, weight: float) -> float:
            return max(excess, 0) / weight if weight > 1e-6 else 0.0

        def estimate_strength(between_var: float) -> float:
            return (
                min(max(noise_var / between_var - 1, 1.0), _FULL_SHRINKAGE)
                if between_var
                else _FULL_SHRINKAGE
            )

        path_var = estimate_variance(
            sums.path_fit - sums.host_fit - (sums.paths - sums.hosts) * noise_var,
            sums.size - sums.path_sizes_within,
        )
        path_contribution = path_var * (
            sums.path_sizes_within - sums.path_squares / sums.size
        )
        host_var = estimate_variance(
            sums.host_fit
            - sums.good**2 / sums.size
            - (sums.hosts - 1) * noise_var
            - path_contribution,
            sums.size - sums.host_squares / sums.size,
        )
        return cls(overall, estimate_strength(host_var), estimate_strength(path_var))


def with_quality_scores(
    df: DataFrame, log_odds: Column, base_rate: float, host: Column, path: Column
) -> DataFrame:
    """Combine each row's classifier ``log_odds`` with the posteriors of its ``host`` and its ``path`` on that host.

    Adds or replaces the columns ``document_score`` (the classifier's probability), ``host_prior`` and
    ``path_prior`` (estimated from the site's other documents), ``score`` (the combined probability)
    and ``kept`` (``score >= 0.5``).

    A null host or path forms its own group, and duplicate rows are all counted and returned. The input is read
    twice, so materialize expensive ``log_odds`` first. Sites are aggregated with grouped sums, regardless of size.
    """
    # Wrap the join keys in structs to make the joins null-safe.
    site_keys = {"host": struct(host.alias("name")), "path": struct(path.alias("name"))}
    rows = wrap_rows(df, log_odds=with_optimizer_barrier(log_odds), **site_keys)
    prob = _sigmoid(col("log_odds"))
    paths = materialize_columnar(
        rows.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_size"), F.sum(prob).alias("path_good")
        )
    )
    hosts = Lookup(_aggregate_by_host(paths), ["host"])
    shrinkage = ShrinkageParams.estimate(hosts.rows)
    sites = hosts.attach(paths, "path").select(*paths.columns, "host_size", "host_good")
    joined = Lookup(sites, ["host", "path"]).attach(
        rows.withColumn("spread", col("row").cast("string")), "spread"
    )

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        """Return the level's leave-one-out mean, since the document itself is already counted as evidence."""
        return (col(f"{level}_good") - prob + strength * prior) / (
            col(f"{level}_size") - 1 + strength
        )

    host_prior = posterior_mean("host", lit(shrinkage.overall), shrinkage.host_strength)
    path_prior = posterior_mean("path", host_prior, shrinkage.path_strength)
    clipped_prior = least(greatest(path_prior, lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
    log_likelihood_ratio = col("log_odds") - math.log(base_rate / (1 - base_rate))
    score = _sigmoid(log_likelihood_ratio + log(clipped_prior / (1 - clipped_prior)))
    score_components = {
        "document_score": prob,
        "host_prior": host_prior,
        "path_prior": path_prior,
    }
    return unwrap_rows(joined, **score_components, score=score, kept=score >= 0.5)


def _aggregate_by_host(paths: DataFrame) -> DataFrame:
    return paths.groupBy("host").agg(
        expr("count(*) AS paths"),
        expr("sum(path_size) AS host_size"),
        expr("sum(path_good) AS host_good"),
        expr("sum(path_good * path_good / path_size) AS path_fit"),
        expr("sum(path_size * path_size) AS path_squares"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text: an intercept, byte and word class fractions, and log lengths."""
    words = Words(texts)
    byte_count = np.maximum([len(text) for text in texts], 1)
    word_count = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    word_masks = (
        words.repeats_previous(),
        words.in_repeated_ngram(3),
        word_lengths == 1,
        word_lengths <= 3,
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            *(
                words.count_bytes(byte_class) / byte_count
                for byte_class in _BYTE_CLASSES
            ),
            *(words.count_words(mask) / word_count for mask in word_masks),
            np.log(byte_count / word_count),
            np.log(word_count),
        ]
    )
