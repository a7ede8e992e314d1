"""Word segmentation for concatenated names such as ``bestonlinecasino``."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, lower, regexp_extract_all

from isohyet.workspace import materialize_columnar

# Rarer words are out of vocabulary. Probabilities sum to 1, so at most 1 / MIN_WORD_PROBABILITY words are learned.
MIN_WORD_PROBABILITY = 5e-6
MAX_WORD_LENGTH = 24

_SEED_WORD_PROBABILITY = 1e-4
_UNKNOWN_WORD_COST = -math.log(MIN_WORD_PROBABILITY)
_UNKNOWN_LETTER_COST = math.log(10)


@dataclass(frozen=True)
class UnigramModel:
    """A unigram language model that stores each word's cost as its negative log probability."""

    costs: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, text: Column | str, seed_words: Iterable[str] = ()
    ) -> UnigramModel:
        """Fit the model on the lowercased letter sequences in ``text``. ``seed_words`` are always in the vocabulary."""
        words_df = df.select(
            explode(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)).alias("word")
        )
        counts_df = materialize_columnar(words_df.groupBy("word").count())
        total = counts_df.agg(F.sum("count")).collect()[0][0] or 1
        vocab_rows = counts_df.filter(
            f"count >= {MIN_WORD_PROBABILITY * total} AND length(word) <= {MAX_WORD_LENGTH}"
        ).collect()
        probs = {word: count / total for word, count in vocab_rows}
        probs |= {
            word: max(probs.get(word, 0), _SEED_WORD_PROBABILITY) for word in seed_words
        }
        return cls({word: -math.log(prob) for word, prob in probs.items()})

    def segment(self, name: str) -> list[str]:
        """Split ``name`` into its most likely word sequence, using the Viterbi algorithm in linear time.

        An out-of-vocabulary word of any length costs as much as the rarest allowed word, plus a per-letter penalty.
        """
        best = [(0.0, 0)]
        best_unknown = (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(best_unknown, (best[-1][0] + _UNKNOWN_WORD_COST, end - 1))
            best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
            starts = range(max(end - MAX_WORD_LENGTH, 0), end)
            candidates = (
                (best[i][0] + self.costs.get(name[i:end], math.inf), i) for i in starts
            )
            best.append(min(best_unknown, *candidates))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]
