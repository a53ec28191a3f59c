"""Filter low-quality documents with heuristic rules, ordered to minimize evaluation cost.

Evaluation short-circuits at the first rule that rejects a document, and metrics are computed
lazily. Rules are ordered by profiling a sample. The order affects cost, never which rows are kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.corpus import select_keyed_texts, map_text_batches, valid_utf8_text

SAMPLE_ROWS = 5000

_REPEAT_WINDOW = 5
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
_LEADING_BYTES = bytes(range(0xC0, 0x100))


class TextMetrics(dict):
    """The ``METRICS`` of one UTF-8 encoded ``text``, each computed on first access and cached."""

    def __missing__(self, name: str) -> Any:
        self[name] = METRICS[name](self)
        return self[name]


class QualityRule(NamedTuple):
    """A named predicate that is true for documents to reject."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _count_bytes(text: bytes, target_bytes: bytes) -> int:
    return len(text) - len(text.translate(None, target_bytes))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(_REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1)
    return _REPEAT_WINDOW + int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum())


METRICS: dict[str, Callable[[TextMetrics], Any]] = {
    "words": lambda m: m["text"].split(),
    "lines": lambda m: [line for line in m["text"].split(b"\n") if line.strip()],
    "n_words": lambda m: len(m["words"]),
    "n_distinct_words": lambda m: len(set(m["words"])),
    "word_chars": lambda m: len(
        m["text"].translate(None, _WHITESPACE_BYTES + _CONTINUATION_BYTES)
    ),
    "n_symbols": lambda m: _count_bytes(m["text"], b"#*$%&|<>"),
    "n_capitals": lambda m: _count_bytes(m["text"], _UPPERCASE_BYTES),
    # Every non-ASCII character counts as a letter.
    "n_letters": lambda m: _count_bytes(
        m["text"], _UPPERCASE_BYTES + _UPPERCASE_BYTES.lower() + _LEADING_BYTES
    ),
    "n_exclamations": lambda m: m["text"].count(b"!"),
    "n_dup_lines": lambda m: len(m["lines"]) - len(set(m["lines"])),
    "dup_line_bytes": lambda m: sum(map(len, m["lines"]))
    - sum(map(len, set(m["lines"]))),
    # Words covered by a repeated 5-gram, including its first occurrence.
    "n_repeat_words": lambda m: _count_repeated_words(m["words"]),
}

BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 10),
    QualityRule(
        "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule("repeated_lines", lambda m: m["dup_line_bytes"] > 0.3 * len(m["text"])),
    QualityRule("tiny_vocabulary", lambda m: m["n_distinct_words"] ** 2 < m["n_words"]),
    QualityRule(
        "odd_word_length",
        lambda m: not 2 <= m["word_chars"] / max(m["n_words"], 1) <= 20,
    ),
    QualityRule("symbol_heavy", lambda m: m["n_symbols"] > 2 + 0.2 * m["n_words"]),
    QualityRule("few_letters", lambda m: m["n_letters"] < 0.5 * m["word_chars"]),
    QualityRule("all_capitals", lambda m: m["n_capitals"] > 0.6 * m["n_letters"]),
    QualityRule("exclamations", lambda m: m["n_exclamations"] > 2 + 0.3 * m["n_words"]),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Order ``rules`` by rejections per second, profiled on about ``sample_rows`` rows.

    Greedily picks the rule that performs best on the documents passing all previous rules, so
    redundant rules rank later. Metrics in ``report`` are excluded from the cost because they are
    always computed. Ties (e.g. on an empty table) preserve the input order.
    """
    sample = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    schema = "verdicts array<boolean>, seconds array<double>"
    profiles = map_text_batches(
        select_keyed_texts(sample), partial(_profile_rules, rules, report), schema
    )
    totals = F.array(*(F.sum(F.col("seconds")[index]) for index in range(len(rules))))
    outcomes = profiles.groupBy("verdicts").agg(
        F.count("*").alias("docs"), totals.alias("seconds")
    )
    passing, remaining, ordered_rules = outcomes.collect(), list(range(len(rules))), []

    def rejections_per_second(index: int) -> float:
        n_rejected = sum(outcome.docs for outcome in passing if outcome.verdicts[index])
        # Add 0.5 so that rules with no rejections are still ranked by cost.
        return (n_rejected + 0.5) / (
            sum(outcome.seconds[index] for outcome in passing) + 1e-9
        )

    while remaining:
        best_index = max(remaining, key=rejections_per_second)
        remaining.remove(best_index)
        ordered_rules.append(rules[best_index])
        passing = [outcome for outcome in passing if not outcome.verdicts[best_index]]
    return ordered_rules


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Return the metrics in ``report``, ``rejected_by`` and ``kept`` for each row of ``docs``.

    Words are split on ASCII whitespace. Null and empty texts have no words and are rejected as too
    short. Rows are evaluated independently, regardless of length or duplicates. If several rules
    reject a document, ``rejected_by`` names the first one evaluated, which may vary between runs.
    """
    metric_fields = "".join(f"{name} long, " for name in report)
    evaluate_batch = partial(_apply_rules, order_rules(docs, rules, report), report)
    evaluated = map_text_batches(
        select_keyed_texts(docs),
        evaluate_batch,
        f"doc_id long, {metric_fields}rejected_by string",
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns.

    The filter runs map-side, so no text is shuffled.
    """
    ordered_rules = order_rules(docs, rules)

    @F.arrow_udf("boolean")
    def passes_rules(texts: pa.Array) -> pa.Array:
        failures = (
            _find_first_failed_rule(ordered_rules, TextMetrics(text=text.as_py()))
            for text in texts
        )
        return pa.array([failure is None for failure in failures], pa.bool_())

    return docs.filter(passes_rules(valid_utf8_text().cast("binary")))


def _find_first_failed_rule(
    rules: Sequence[QualityRule], metrics: TextMetrics
) -> str | None:
    return next((rule.name for rule in rules if rule.rejects(metrics)), None)


def _apply_rules(
    rules: Sequence[QualityRule], report: Sequence[str], rows: pa.RecordBatch
) -> dict[str, object]:
    columns = {name: [] for name in (*report, "rejected_by")}
    for text in rows["text"].cast(pa.binary()).to_pylist():
        metrics = TextMetrics(text=text)
        for name in report:
            columns[name].append(metrics[name])
        columns["rejected_by"].append(_find_first_failed_rule(rules, metrics))
    return {"doc_id": rows["document"].field("doc_id"), **columns}


def _profile_rules(
    rules: Sequence[QualityRule], report: Sequence[str], rows: pa.RecordBatch
) -> dict[str, object]:
    rejections, seconds = [], []
    for text in rows["text"].cast(pa.binary()).to_pylist():
        cached_metrics = TextMetrics(text=text)
        cached_metrics.update({name: cached_metrics[name] for name in report})
        results = [_time_rule(rule, TextMetrics(cached_metrics)) for rule in rules]
        rejections.append([is_rejected for is_rejected, _ in results])
        seconds.append([elapsed for _, elapsed in results])
    return {"verdicts": rejections, "seconds": seconds}


def _time_rule(rule: QualityRule, metrics: TextMetrics) -> tuple[bool, float]:
    start = time.perf_counter()
    return bool(rule.rejects(metrics)), time.perf_counter() - start
