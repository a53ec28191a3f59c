"""Detecting license statements by ordered signature rules. Built-in functions only.

A text is searched only for the signatures whose keywords it has, which for most texts is none. The
matches become intervals of words. An interval inside another gives way to it, so that "CC BY" is
not reported within "CC BY-NC 4.0". Of the rest, one that overlaps a match of higher priority goes
too.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.corpus import select_keyed_texts
from tallyweave.llm.license_signatures import SIGNATURES, Signature
from tallyweave.workspace import materialize

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Lower case would turn this sign into an ASCII letter, as it does no other character.
_KELVIN_SIGN = "\u212a"
_RULES_TYPE = (
    "array<struct<keywords: array<string>, regex: string,"
    " about: struct<rank: int, label: string, confidence: double, base: boolean>>>"
)


def find_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """One row per license statement: its ``label``, ``first_word``, ``last_word``, ``confidence``.

    Words are runs of ASCII letters and digits and of anything beyond ASCII. They are compared
    without case and numbered from 0. Earlier ``signatures`` have the higher priority. Null and
    empty texts have no statements, and repeated rows count once.
    """
    stated = _resolve_detections(_scan_signatures(docs, signatures)).filter("stands")
    return stated.select(
        "document.doc_id", "label", "first_word", "last_word", "confidence"
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """For every row of ``docs``: its number of words and a summary of its license statements.

    ``n_base`` counts the places of base phrases, suppressed or not. ``first_word`` and
    ``last_word`` are their smallest and largest start, else null, and ``base_labels`` their labels.
    ``labels`` has those of ``find_licenses`` as well. Both are sorted and joined by commas.
    ``score`` is the highest confidence, or 0 if nothing is found, as in a null or empty text.
    Repeated rows get equal results.
    """
    scanned = materialize(_scan_signatures(docs, signatures), "license-matches")
    base = F.col("base")
    label = F.col("label")
    start = F.col("first_word")
    summaries = (
        _resolve_detections(scanned)
        .filter(base | F.col("stands"))
        .groupBy("document")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, start)).alias("first_word"),
            F.max(F.when(base, start)).alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(base, label))), ",").alias(
                "base_labels"
            ),
            F.array_join(F.sort_array(F.collect_set(label)), ",").alias("labels"),
            F.max("confidence").alias("score"),
        )
    )
    return (
        scanned.join(summaries, "document", "left")
        .select("document.doc_id", "n_words", *summaries.columns[1:])
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _scan_signatures(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Each row's ``n_words`` and ``matches``, in one pass and without a shuffle.

    A signature cuts the text into ``runs``, which are given as numbers of words: what comes before
    its first match, that match, what comes before the next, and so on.
    """
    rules = [
        {
            "keywords": each.keywords,
            "regex": f" (?:{each.regex})(?= )",
            "about": {
                "rank": rank,
                "label": each.label,
                "confidence": each.confidence,
                "base": each.base,
            },
        }
        for rank, each in enumerate(signatures)
    ]
    keywords = sorted({keyword for rule in rules for keyword in rule["keywords"]})
    lowered = F.lower(F.replace("text", F.lit(_KELVIN_SIGN), F.lit("\ufffd")))
    words = F.col("words")
    present = F.col("present")
    spaced = F.col("spaced")

    def is_open(rule: Column) -> Column:
        return F.forall(
            rule["keywords"], lambda keyword: F.array_contains(present, keyword)
        )

    def search(rule: Column) -> Column:
        runs = F.split(F.regexp_replace(spaced, rule["regex"], F.lit(";$0;")), ";")
        lengths = F.transform(
            runs,
            lambda run: F.octet_length(run)
            - F.octet_length(F.replace(run, F.lit(" "))),
        )
        return F.struct(rule["about"].alias("about"), lengths.alias("runs"))

    gated = F.filter(_typed_literal(rules, _RULES_TYPE), is_open)
    matching = F.filter(gated, lambda rule: F.regexp_like(spaced, rule["regex"]))
    prepared = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.array_intersect(words, _typed_literal(keywords, "array<string>")).alias(
            "present"
        ),
        F.concat_ws(" ", F.lit(""), words, F.lit("")).alias("spaced"),
    )
    return (
        select_keyed_texts(docs)
        .withColumn("words", F.array_remove(F.split(lowered, _SEPARATORS), ""))
        # As a generator these are computed once, and not again for each signature.
        .select("document", F.inline(F.array(prepared)))
        .select("document", "n_words", F.transform(matching, search).alias("matches"))
    )


def _resolve_detections(scanned: DataFrame) -> DataFrame:
    """Every match as an interval of words, and whether it ``stands`` against the others."""
    runs = (
        scanned.select("document", F.inline_outer("matches"))
        .select("document", "about.*", F.posexplode("runs").alias("run", "words"))
        .distinct()
        .repartition("document")
    )
    end = F.sum("words").over(Window.partitionBy("document", "rank").orderBy("run"))
    intervals = runs.withColumns(
        {"first_word": end - F.col("words"), "last_word": end - 1}
    )
    first = F.col("first_word")
    last = F.col("last_word")
    rank = F.col("rank")

    outermost_first = Window.partitionBy("document").orderBy(first, last.desc(), rank)
    reach = F.max(last).over(outermost_first.rowsBetween(Window.unboundedPreceding, -1))
    is_outer = F.coalesce(reach < last, F.lit(True))
    intervals = (
        intervals.filter("run % 2 = 1")
        .withColumn("is_outer", is_outer)
        .drop("run", "words")
    )

    # Each word goes to the best outer match on it. A match stands if it gets all its words.
    winner = F.min(F.when(F.col("is_outer"), rank)).over(
        Window.partitionBy("document", "word")
    )
    return (
        intervals.withColumn("word", F.explode(F.sequence(first, last)))
        .withColumn("wins", F.col("is_outer") & (winner == rank))
        .groupBy(*intervals.columns)
        .agg(F.every("wins").alias("stands"))
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
