"""Detect toxic passages as maximal-scoring segments and use them to score documents.

Words are scored by their log-odds of appearing in toxic versus clean documents, and passages are
the segments with the highest total score. Longer texts produce higher scores by chance, so each
segment is tested against the extreme-value distribution for clean text (Karlin and Altschul, 1990).
A document's score is a calibrated probability derived from its significant passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.corpus import (
    select_keyed_texts,
    map_text_batches,
    broadcast_with_code,
)
from tallyweave.llm.segments import Segment, find_maximal_segments
from tallyweave.llm.words import TokenizedTexts

SEGMENTS_TYPE = "array<struct<first_word: long, last_word: long, log_odds: double>>"


class Lexicon(NamedTuple):
    """Log-odds for words that indicate toxicity, and a negative background score for all others."""

    gains: dict[str, float]
    background: float


@dataclass(frozen=True)
class NullDistribution:
    """Model of clean text: ``rate * exp(-decay * s)`` segments per word score at least ``s``."""

    rate: float
    decay: float
    significance: float = 0.05

    def log_p_value(self, log_odds: Column, n_words: Column) -> Column:
        """Return the log probability of a segment reaching ``log_odds`` in clean text this long."""
        log_expected = F.log(self.rate * n_words) - self.decay * log_odds
        exact = F.log(-F.expm1(-F.exp(log_expected)))
        return F.when(log_expected > -30, exact).otherwise(log_expected)

    def evidence(self, segments: Column, n_words: Column) -> Column:
        """Return the total surprisal (negative log p-value) of the significant segments.

        Falls back to the maximum surprisal if none is significant, or 0 if there are no segments.
        """
        surprisals = F.transform(
            segments, lambda s: -self.log_p_value(s["log_odds"], n_words)
        )
        significant = F.filter(surprisals, lambda x: x >= -math.log(self.significance))
        total = F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x)
        return F.greatest(total, F.array_max(surprisals))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model of document toxicity: log-odds = ``intercept + slope * log(1 + evidence)``."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``n_words``, a ``score`` from 0 to 1 and toxic ``passages`` for each row of ``docs``.

    Only the text is scored. Each passage has zero-based first and last word indices, log-odds and
    a p-value. Null and empty texts have no passages and get the minimum score. Rows are scored
    independently, regardless of length or duplicates.
    """
    lexicon = broadcast_with_code(docs.sparkSession, model.lexicon)
    schema = f"doc_id long, n_words long, segments {SEGMENTS_TYPE}"
    scanned = map_text_batches(
        select_keyed_texts(docs), partial(_scan, lexicon), schema
    )
    segments = F.col("segments")
    n_words = F.col("n_words")
    null_dist = model.chance

    def add_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", F.exp(null_dist.log_p_value(segment["log_odds"], n_words))
        )

    passages = F.filter(
        F.transform(segments, add_p_value),
        lambda s: s["p_value"] <= null_dist.significance,
    )
    log_odds = model.intercept + model.slope * F.log1p(
        null_dist.evidence(segments, n_words)
    )
    score = 1 / (1 + F.exp(-log_odds))
    return scanned.select(
        "doc_id", "n_words", score.alias("score"), passages.alias("passages")
    )


def iter_text_segments(
    words: TokenizedTexts, lexicon: Lexicon
) -> Iterator[list[Segment]]:
    """Yield the maximal-scoring segments of each text."""
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    scores = np.fromiter(map(lexicon.gains.get, vocabulary, repeat(0.0)), float)[
        words.codes
    ]
    match_indices = np.flatnonzero(scores)
    matches = list(
        zip(words.positions()[match_indices].tolist(), scores[match_indices].tolist())
    )
    offsets = np.searchsorted(
        words.owners[match_indices], np.arange(len(words.counts) + 1)
    )
    for start, stop in pairwise(offsets.tolist()):
        yield find_maximal_segments(matches[start:stop], lexicon.background)


def _scan(lexicon: Broadcast[Lexicon], rows: pa.RecordBatch) -> dict[str, object]:
    words = TokenizedTexts.of(rows["text"])
    return {
        "doc_id": rows["document"].field("doc_id"),
        "n_words": words.counts,
        "segments": list(iter_text_segments(words, lexicon.value)),
    }
