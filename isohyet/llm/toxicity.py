"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, explode, xxhash64

from isohyet.functions.sqltext import named
from isohyet.llm.folding import normalize_words
from isohyet.llm.logit import fit_sparse_logit, sigmoid
from isohyet.llm.rows import sample_labelled_texts
from isohyet.llm.text import map_texts
from isohyet.workspace import materialize_columnar

# English seed lexicon: terms that are almost always insults, and milder terms that often are.
_INSULTS = "asshole* bastard* bitch* cretin* dumbass* fuck* idiot* imbecile* loser losers moron* scum scumbag*".split()
_INSULTING_PHRASES = [
    "go to hell",
    "i hate you",
    "kill yourself",
    "piece of shit",
    "shut up",
]
_MILD_INSULTS = "clown disgusting dumb fool freak garbage jerk pathetic stupid trash ugly worthless".split()
INITIAL_WEIGHTS = dict.fromkeys(_INSULTS + _INSULTING_PHRASES, 4.0) | dict.fromkeys(
    _MILD_INSULTS, 2.0
)

# Allowlist of harmless phrases that contain lexicon terms.
EXCEPTION_PHRASES = tuple(
    "circus clown*, clown fish, dumb luck, dumb terminal*, freak accident*, garbage can*, garbage collect*, "
    "idiot proof, jerk chicken, knee jerk, pathetic fallacy, pond scum, soap scum, take out the trash, "
    "trash bag*, trash can*, ugly duckling".split(", ")
)

MAX_LABELLED_DOCUMENTS = 30_000
MAX_LEARNED_TERMS = 5_000

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 60
# Minimum log-likelihood ratio in favor of the toxic class for a term to be a candidate.
_MIN_EVIDENCE = 6.0

# Match counts are divided by the square root of the text length, smoothed for short texts and scaled to 1 at 250 words.
_SMOOTHING_WORDS = 50
_UNIT_WORDS = 300

_MATCHES_TYPE = pa.list_(pa.struct({"term": pa.int32(), "rate": pa.float64()}))
_RESULT_TYPE = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})


@dataclass(frozen=True)
class ToxicityLexicon:
    """Terms and their log-odds weights. A term is a word or phrase; a trailing ``*`` matches any suffix."""

    weights: Mapping[str, float] = field(default_factory=INITIAL_WEIGHTS.copy)
    bias: float = -3.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the toxicity ``score`` (0 to 1) and the ``terms`` matched anywhere in the text.

        The score is the sigmoid of the bias plus the weighted, length-normalized match counts. Matches
        inside an exception phrase are ignored. Null, empty and clean texts are scored on the bias alone.
        """
        terms = list(self.weights)
        weights = list(self.weights.values())
        bias = self.bias
        matcher = _TermMatcher(terms, self.exceptions)

        def score_text(text_bytes: bytes) -> tuple[float, list[str]]:
            matches = matcher.hits(text_bytes)
            return sigmoid(
                bias + sum(weights[term_id] * rate for term_id, rate in matches)
            ), [terms[term_id] for term_id, _ in matches]

        return map_texts(text, lambda texts: list(map(score_text, texts)), _RESULT_TYPE)

    def refit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED_DOCUMENTS,
    ) -> ToxicityLexicon:
        """Extend and reweight the lexicon by training on ``labels.toxic`` for at most ``max_labelled`` documents.

        Words and stems associated with toxic documents are added, in any language. A logistic regression
        initialized from the current weights then updates them and drops redundant terms. Texts are deduplicated.
        Null and conflicting labels are skipped; the lexicon is returned unchanged unless both classes are present.
        """
        examples_df = materialize_columnar(
            sample_labelled_texts(documents, labels, "toxic", max_labelled).distinct()
        )
        class_counts = dict(examples_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return self
        initial_weights = dict.fromkeys(
            _select_toxic_terms(
                examples_df, class_counts[True] / sum(class_counts.values())
            ),
            0.0,
        ) | dict(self.weights)

        matcher = _TermMatcher(initial_weights, self.exceptions)
        matches_col = map_texts(
            "text", lambda texts: list(map(matcher.hits, texts)), _MATCHES_TYPE
        )
        train_table = examples_df.select(
            matches_col.alias("hits"), "label", xxhash64("text", "label").alias("order")
        ).toArrow()
        train_table = train_table.sort_by("order")
        matches = train_table["hits"].combine_chunks()
        coo_arrays = (
            array.to_numpy()
            for array in (matches.value_parent_indices(), *matches.flatten().flatten())
        )
        weights, bias = fit_sparse_logit(
            *coo_arrays,
            train_table["label"].to_numpy(),
            np.array(list(initial_weights.values())),
        )
        learned_weights = {
            term: weight
            for term, weight in zip(initial_weights, weights.tolist(), strict=True)
            if weight > 0
        }
        return ToxicityLexicon(learned_weights, bias, self.exceptions)


def _select_toxic_terms(examples_df: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words and stems that occur mostly in toxic examples, by descending log-likelihood ratio."""
    distinct_words = map_texts(
        "text",
        lambda texts: [list(set(normalize_words(text))) for text in texts],
        pa.list_(pa.string()),
    )
    words_df = examples_df.select(explode(distinct_words).alias("word"), "label")
    vocab_df = words_df.groupBy("word").agg(
        count_if("label").alias("toxic"), F.count("*").alias("seen")
    )

    stem_exprs = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL), substr(word, {n + 1}, 1)"
        for n in _STEM_LENGTHS
    )
    stack_expr = f"stack({len(_STEM_LENGTHS) + 1}, word, '', {', '.join(stem_exprs)}) AS (term, next_letter)"
    next_letter_expr = "if(toxic > 0, ascii(next_letter), NULL)"
    aggregates = {
        "share": "sum(toxic) / sum(seen)",
        "seen": "sum(seen)",
        "forks": f"min({next_letter_expr}) < max({next_letter_expr})",
    }
    terms_df = vocab_df.selectExpr(stack_expr, "toxic", "seen").filter(
        f"length(term) <= {_MAX_TERM_LENGTH}"
    )
    terms_df = terms_df.groupBy("term").agg(*named(aggregates))
    llr_expr = f"seen * (share * ln(share / {toxic_rate}) + coalesce((1 - share) * ln((1 - share) / {1 - toxic_rate}), 0))"
    # Skip stems that are always followed by the same letter: they are just less specific versions of a longer term.
    candidates_df = terms_df.filter(
        f"share >= {(1 + toxic_rate) / 2} AND (forks OR NOT endswith(term, '*'))"
    )
    scored_df = candidates_df.selectExpr("term", f"{llr_expr} AS evidence").filter(
        f"evidence >= {_MIN_EVIDENCE}"
    )
    return [
        row.term
        for row in scored_df.orderBy(desc("evidence"), "term")
        .limit(MAX_LEARNED_TERMS)
        .collect()
    ]


class _TermMatcher:
    """A single Aho-Corasick automaton for all terms and exceptions. Patterns are space-padded to match whole words."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, pattern in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            normalized = b" ".join(normalize_words(pattern.encode())).decode()
            padding = "" if pattern.endswith("*") else " "
            # Normalization maps the digit 1 to i, but it may have been a substitute for l.
            for variant in {normalized, normalized.replace("l", "i")} - {""}:
                self._automaton.add_word(
                    f" {variant}{padding}", (term_id, len(variant), len(padding))
                )
        self._automaton.make_automaton()

    def hits(self, text: bytes) -> list[tuple[int, float]]:
        """Return the index and length-normalized count of each term matched outside the exception phrases."""
        words = normalize_words(text)
        matches = (
            self._automaton.iter(b" ".join([b"", *words, b""]).decode())
            if len(self._automaton)
            else ()
        )
        term_spans, excluded_positions = [], set()
        for end_index, (term_id, length, padding_length) in matches:
            span = range(
                end_index - padding_length - length + 1, end_index - padding_length + 1
            )
            if term_id is None:
                excluded_positions.update(span)
            else:
                term_spans.append((term_id, span))
        counts = Counter(
            term_id
            for term_id, span in term_spans
            if not excluded_positions.issuperset(span)
        )
        scale = math.sqrt(_UNIT_WORDS / (len(words) + _SMOOTHING_WORDS))
        return [(term_id, count * scale) for term_id, count in sorted(counts.items())]
