"""Suggest corrections for mistyped references using fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import normalize_alphanumeric
from tallyweave.plans.ledger import SOURCES
from tallyweave.plans.presence import is_present_in
from tallyweave.workspace import materialize


def near_miss_references(status: DataFrame) -> DataFrame:
    """Pair each key found in only one source with similar keys that are missing from that source
    but present in several others.

    Keys are normalized to letters and digits, and may differ by one insertion, deletion,
    substitution or adjacent transposition. The join uses signatures that two keys share only if
    they are within that distance, so it is no larger than its result, however similar the keys are.
    """
    is_orphan = F.col("available_count") == 1
    relevant_sources = F.array(
        *(
            F.when(is_present_in(source) == is_orphan, source.group)
            for source in SOURCES
        )
    )
    keys = materialize(
        status.select(
            "match_key",
            is_orphan.alias("is_orphan"),
            F.explode(relevant_sources).alias("source"),
            normalize_alphanumeric("match_key").alias("plain"),
        )
        .filter(F.col("source").isNotNull() & (F.col("plain") != ""))
        .withColumn("tag", F.xxhash64("source", "plain")),
        "open-keys",
    )
    # A key at least two characters longer than every key on the other side cannot match. Drop such
    # keys (e.g. free-text notes) early, since computing signatures is quadratic in key length.
    max_lengths = [
        row[1]
        for row in keys.groupBy("is_orphan").agg(F.max(F.length("plain"))).collect()
    ]
    keys = keys.filter(F.length("plain") <= min(max_lengths, default=0) + 1)
    orphans = keys.filter("is_orphan")
    candidates = keys.filter("not is_orphan")

    candidate_pairs = (
        _explode_signatures(orphans, _orphan_signatures(), "orphan_tag")
        .join(
            _explode_signatures(candidates, _candidate_signatures(), "candidate_tag"),
            "signature",
        )
        .select("orphan_tag", "candidate_tag")
        .distinct()
    )
    # Signatures and tags are hashes and can collide, so verify each pair against the actual text.
    return (
        candidate_pairs.join(_alias_for_side(orphans, "orphan"), "orphan_tag")
        .join(_alias_for_side(candidates, "candidate"), "candidate_tag")
        .withColumn(
            "distance", _edit_distance(F.col("orphan_plain"), F.col("candidate_plain"))
        )
        .filter("distance is not null and orphan_source = candidate_source")
        .select("orphan_key", "candidate_key", "orphan_source", "distance")
    )


def _orphan_signatures() -> list[Column]:
    """Return signatures for a substitution, insertion, deletion and transposition at ``cut``.

    Deleting past the last character is a no-op, which yields the signature of the unchanged key.
    """
    text, pos = F.col("text"), F.col("cut")
    return [
        _wildcard_signature(_prefix(text, pos), _suffix(text, pos + 1)),
        _wildcard_signature(_prefix(text, pos), _suffix(text, pos)),
        _exact_signature(F.concat(_prefix(text, pos), _suffix(text, pos + 1))),
        _exact_signature(_swap_adjacent_chars(text, pos)),
    ]


def _candidate_signatures() -> list[Column]:
    """Return the signature with a wildcard at ``cut``, or the exact one past the end of the key."""
    text, pos = F.col("text"), F.col("cut")
    masked = _wildcard_signature(_prefix(text, pos), _suffix(text, pos + 1))
    return [F.when(pos < F.length(text), masked).otherwise(_exact_signature(text))]


def _explode_signatures(
    keys: DataFrame, signatures: list[Column], tag_alias: str
) -> DataFrame:
    texts = keys.select(
        "source", "tag", F.col("plain").cast("binary").alias("text")
    ).distinct()
    positions = texts.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length("text")))
    )
    return positions.select(
        F.col("tag").alias(tag_alias),
        F.explode(F.array(*signatures)).alias("signature"),
    )


def _wildcard_signature(prefix: Column, suffix: Column) -> Column:
    return F.xxhash64("source", prefix, F.lit("?"), suffix)


def _exact_signature(text: Column) -> Column:
    return F.xxhash64("source", text)


def _edit_distance(left: Column, right: Column) -> Column:
    is_single_edit = F.levenshtein(left, right, 1) == 1
    positions = F.sequence(F.lit(0), F.length(left))
    is_transposition = F.exists(
        positions, lambda pos: _swap_adjacent_chars(left, pos) == right
    )
    return F.when(left == right, 0).when(is_single_edit | is_transposition, 1)


def _swap_adjacent_chars(text: Column, pos: Column) -> Column:
    first = F.substring(text, pos + 1, 1)
    second = F.substring(text, pos + 2, 1)
    return F.concat(_prefix(text, pos), second, first, _suffix(text, pos + 2))


def _prefix(text: Column, pos: Column) -> Column:
    return F.substring(text, 1, pos)


def _suffix(text: Column, pos: Column) -> Column:
    return F.substr(text, pos + 1)


def _alias_for_side(keys: DataFrame, side: str) -> DataFrame:
    names = (f"{side}_{name}" for name in ("key", "source", "plain", "tag"))
    return keys.select("match_key", "source", "plain", "tag").toDF(*names)
