"""URL filtering with explicit allow/block rules, falling back to a classifier over host and path tokens."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from isohyet.llm.multinomials import log_ratios
from isohyet.llm.rows import with_optimizer_barrier, unwrap_rows, wrap_rows
from isohyet.llm.segmentation import UnigramModel
from isohyet.llm.sharing import broadcast

# Keywords for gambling, adult, drug, advertising and fraud sites. Used as weak labels for unlabeled URLs.
UNWANTED_WORDS = frozenset(
    "ads adserver adult bets betting casino casinos cialis escort escorts gambling jackpot keygen malware "
    "payday phishing pills poker popunder porn porno roulette slots spam viagra warez xxx".split()
)
# Common words in domain names, which the segmenter's vocabulary should include regardless of corpus language.
SITE_WORDS = frozenset(
    "app best blog book buy cheap city click club daily deals farm free game games home hot info live "
    "mail media money music net new news now online play shop site store tech the top track web win world".split()
)

NUM_BUCKETS = 1 << 18
_SMOOTHING = 0.1
_LETTERS = re.compile(r"[^\W\d_]+")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule that matches a host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(
        coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")),
        uppercase,
        uppercase.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the earlier rule.

    The rules compile to a single expression, which suits a hand-written list of up to a few hundred.
    """
    match_exprs = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes over hashed URL tokens, with host and path tokens as separate features."""

    segmenter: UnigramModel
    prior_log_odds: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls, urls_df: DataFrame, segmenter: UnigramModel, blocked: Column | None = None
    ) -> UrlClassifier:
        """Train on per-class token counts of the ``url`` column. Each task emits only its aggregated counts.

        ``blocked`` is the label. If it is null or omitted, a row is labeled by whether its segmented host
        contains any of the :data:`UNWANTED_WORDS`; the model then learns other tokens typical of such sites.
        """
        segmenter_bc = broadcast(urls_df.sparkSession, segmenter)

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The extra bucket at index NUM_BUCKETS holds the number of URLs per class.
            tokenize = _make_word_splitter(segmenter_bc.value)
            counts = np.zeros((2, NUM_BUCKETS + 1), np.int64)
            for batch in batches:
                for host, path, label in zip(*batch.to_pydict().values()):
                    is_blocked = (
                        not UNWANTED_WORDS.isdisjoint(tokenize(host))
                        if label is None
                        else label
                    )
                    np.add.at(
                        counts[int(is_blocked)],
                        [
                            *_hash_to_buckets(tokenize(host), tokenize(path)),
                            NUM_BUCKETS,
                        ],
                        1,
                    )
            nonzero = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                {
                    "bucket": nonzero,
                    "allowed": counts[0, nonzero],
                    "blocked": counts[1, nonzero],
                }
            )

        label = (lit(None) if blocked is None else blocked).cast("boolean")
        training_df = urls_df.select(url_host("url"), url_path("url"), label).toDF(
            "host", "path", "label"
        )
        partial_counts_df = training_df.mapInArrow(
            count_tokens, "bucket bigint, allowed bigint, blocked bigint"
        )
        totals = partial_counts_df.groupBy("bucket").sum("blocked", "allowed").toArrow()
        positives, negatives = counts = np.zeros((2, NUM_BUCKETS + 1))
        counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
        return cls(
            segmenter,
            math.log((positives[-1] + 1) / (negatives[-1] + 1)),
            log_ratios(positives[:-1], negatives[:-1], _SMOOTHING),
        )

    def judge(self, urls_df: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Classify each ``url`` and add the following columns, replacing any with the same names.

        - ``host`` and ``path``: both empty if the URL is null or has no ``://``;
        - ``rule``: the longest matching rule, or null;
        - ``verdict``: the rule's verdict if one matches, else ``block`` if ``block_score`` > 0.5, else ``allow``;
        - ``block_score``: the predicted probability, which equals the prior for a URL with no tokens;
        - ``host_words``: the segmented host.

        Each row is scored independently; URLs are not deduplicated.
        """
        model_bc = broadcast(urls_df.sparkSession, (self.segmenter, self.weights))

        def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            tokenize = _make_word_splitter(model_bc.value[0])
            weights = model_bc.value[1]
            for hosts, paths in batches:
                host_words, path_words = (
                    list(map(tokenize, column.to_pylist())) for column in (hosts, paths)
                )
                log_likelihood_ratios = [
                    weights[buckets].sum()
                    for buckets in map(_hash_to_buckets, host_words, path_words)
                ]
                columns = [
                    pa.array(host_words, pa.list_(pa.string())),
                    pa.array(log_likelihood_ratios, pa.float64()),
                ]
                yield pa.StructArray.from_arrays(columns, ["words", "evidence"])

        host, path = col("host"), col("path")
        scored_df = wrap_rows(
            urls_df, host=url_host("url"), path=url_path("url")
        ).select(
            "*",
            matching_rule(host, path, rules).alias("rule"),
            with_optimizer_barrier(
                arrow_udf(score, "words array<string>, evidence double")(host, path)
            ).alias("model"),
        )
        probability = 1 / (1 + exp(-col("model.evidence") - self.prior_log_odds))
        verdict = coalesce(
            "rule.verdict", when(probability > 0.5, "block").otherwise("allow")
        )
        output_cols = {
            "rule": col("rule.name"),
            "verdict": verdict,
            "block_score": probability,
        }
        return unwrap_rows(
            scored_df,
            host=host,
            path=path,
            **output_cols,
            host_words=col("model.words"),
        )


def _make_word_splitter(segmenter: UnigramModel) -> Callable[[str], list[str]]:
    """Return a function that splits a host or path into words, with an LRU cache for repeated tokens."""
    segment = lru_cache(1 << 16)(segmenter.segment)
    return lambda url_part: [
        word
        for token in _LETTERS.findall(unquote(url_part).lower())
        for word in segment(token)
    ]


def _hash_to_buckets(host_words: Sequence[str], path_words: Sequence[str]) -> list[int]:
    tokens = [*host_words, *(f"/{word}" for word in path_words)]
    return [zlib.crc32(token.encode()) % NUM_BUCKETS for token in tokens]
