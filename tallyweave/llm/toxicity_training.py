"""Train a toxicity model from labelled documents.

The lexicon is built from word counts. The null distribution and the calibration are fitted on
out-of-fold scores, since a lexicon's scores on its own training texts are optimistically biased.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.corpus import (
    DOCUMENT_TYPE,
    select_keyed_texts,
    map_text_batches,
    broadcast_with_code,
)
from tallyweave.llm.toxicity import (
    SEGMENTS_TYPE,
    NullDistribution,
    Lexicon,
    ToxicityModel,
    iter_text_segments,
)
from tallyweave.llm.words import TokenizedTexts, hash_word_patterns
from tallyweave.operators.skew import deterministic_sample
from tallyweave.session import run_concurrently
from tallyweave.workspace import materialize, short_lived_copies

MAX_LABELS = 1_000_000
MAX_LEXICON = 100_000

_NUM_FOLDS = 4
# Dirichlet prior: a pseudo-count for each word, applied at equal rates in both classes.
_PRIOR_COUNT = 2.0
# A lexicon word must pass a likelihood-ratio test at 0.1% and have an odds ratio of at least 2.
_MIN_DEVIANCE = 10.83
_MIN_LOG_ODDS = math.log(2)
_MAX_BACKGROUND = -1e-3
_SHINGLE_OFFSETS = [0, 1, 2, 3, 4]
_NUM_BANDS = 6


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_lexicon: int = MAX_LEXICON,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    At most ``max_labels`` labels are used, sampled by id hash, and the lexicon keeps its
    ``max_lexicon`` most significant words. These limits bound all broadcast and collected data.
    Labels containing nulls are ignored, and an id with conflicting labels is treated as toxic.
    Exact and near duplicates count once per label, so a heavily duplicated text cannot make its
    neutral words look toxic. If either class is missing, every text gets the same score.
    """
    with short_lived_copies():
        examples = _build_training_examples(docs, labels, max_labels)
        word_counts = materialize(_aggregate_word_counts(examples), "word-counts")
        fold_totals = (
            word_counts.groupBy("fold")
            .agg(*(F.sum(name) for name in word_counts.columns[2:]))
            .collect()
        )

        def fit_lexicon_excluding(fold: int) -> Lexicon:
            totals = (
                np.array([row[1:] for row in fold_totals if row.fold != fold])
                .reshape(-1, 4)
                .sum(0)
            )
            return _fit_lexicon(
                word_counts.filter(F.col("fold") != fold), totals.tolist(), max_lexicon
            )

        spark = docs.sparkSession
        *fold_lexicons, full_lexicon = run_concurrently(
            spark, [partial(fit_lexicon_excluding, f) for f in range(_NUM_FOLDS + 1)]
        )
        scan = partial(_scan_held_out, broadcast_with_code(spark, fold_lexicons))
        held_out = map_text_batches(
            examples, scan, f"toxic boolean, n_words long, segments {SEGMENTS_TYPE}"
        )
        held_out = materialize(held_out, "segments")
        null_distribution = _fit_null_distribution(held_out.filter(~F.col("toxic")))
        return ToxicityModel(
            full_lexicon,
            null_distribution,
            *_fit_platt_scaling(held_out, null_distribution),
        )


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return one label for each of the ``max_labels`` ids with the smallest hashes.

    Large hashes are filtered out first, so the final ranking task does not read every label.
    """
    deduplicated = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    downsample_factor = max(deduplicated.count() // (2 * max_labels + 1), 1)
    candidates = deduplicated.filter(
        deterministic_sample(downsample_factor, ["doc_id"])
    )
    return candidates.orderBy(F.xxhash64("doc_id")).limit(max_labels)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Deduplicate labelled documents with MinHash LSH and return ``text``, label and ``fold``.

    A document is kept only if it comes first in the bucket of each of its bands.
    """
    texts = select_keyed_texts(docs, "doc_id")
    labelled = texts.join(F.broadcast(sample_labels(labels, max_labels)), "doc_id")
    schema = f"document {DOCUMENT_TYPE}, toxic boolean, band long"
    representatives = (
        map_text_batches(labelled, _compute_minhash_bands, schema)
        .groupBy("band", "toxic")
        .agg(F.min("document").alias("document"))
        .groupBy("document", "toxic")
        .count()
        .filter(F.col("count") == _NUM_BANDS)
        .select(
            "document",
            "toxic",
            F.pmod(F.hash("document.text_hash"), _NUM_FOLDS).alias("fold"),
        )
    )
    return texts.join(F.broadcast(materialize(representatives, "examples")), "document")


def _aggregate_word_counts(examples: DataFrame) -> DataFrame:
    """Compute the document and term frequency per class for each word and fold."""
    batch_counts = map_text_batches(
        examples,
        _count_words,
        "word string, fold int, toxic boolean, docs long, uses long",
    )
    is_toxic = F.col("toxic")
    return batch_counts.groupBy("word", "fold").agg(
        *(
            F.sum(F.when(in_class, F.col(metric)).otherwise(0)).alias(
                f"{label}_{metric}"
            )
            for metric in ("docs", "uses")
            for label, in_class in (("toxic", is_toxic), ("clean", ~is_toxic))
        )
    )


def _fit_lexicon(
    word_counts: DataFrame, totals: list[int], max_lexicon: int
) -> Lexicon:
    """Fit word log-odds from document frequencies, so repeats in one text cannot inflate them."""
    total_toxic, total_clean, toxic_words, clean_words = totals
    if not total_toxic or not total_clean:
        return Lexicon({}, _MAX_BACKGROUND)
    toxic_share = total_toxic / (total_toxic + total_clean)
    toxic_docs = F.col("toxic_docs")
    clean_docs = F.col("clean_docs")
    log_odds = F.log(
        (toxic_docs / toxic_share + _PRIOR_COUNT)
        / (clean_docs / (1 - toxic_share) + _PRIOR_COUNT)
    )

    def deviance(observed: Column, expected_share: float) -> Column:
        ratio = observed / ((toxic_docs + clean_docs) * expected_share)
        return F.when(observed > 0, 2 * observed * F.log(ratio)).otherwise(0)

    significant_words = (
        word_counts.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in word_counts.columns[2:]))
        .withColumns(
            {
                "gain": log_odds,
                "deviance": deviance(toxic_docs, toxic_share)
                + deviance(clean_docs, 1 - toxic_share),
            }
        )
        .filter((F.col("gain") >= _MIN_LOG_ODDS) & (F.col("deviance") >= _MIN_DEVIANCE))
        .orderBy(F.desc("deviance"), "word")
        .limit(max_lexicon)
        .collect()
    )
    toxic_oov_rate = 1 - sum(row.toxic_uses for row in significant_words) / (
        toxic_words + 1
    )
    clean_oov_rate = 1 - sum(row.clean_uses for row in significant_words) / (
        clean_words + 1
    )
    background = min(math.log(toxic_oov_rate / clean_oov_rate), _MAX_BACKGROUND)
    return Lexicon({row.word: row.gain for row in significant_words}, background)


def _fit_null_distribution(clean_docs: DataFrame) -> NullDistribution:
    """Fit an exponential tail to the segment scores above their mean.

    True log-odds would decay at a rate of 1. One pseudo-observation at that rate dominates the fit
    when the clean texts have almost no segments.
    """
    (n_words,) = clean_docs.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()
    scores = clean_docs.select(F.explode("segments.log_odds").alias("score"))
    (threshold,) = scores.agg(
        F.coalesce(F.round(F.avg("score"), 6), F.lit(0.0))
    ).first()
    excess = F.coalesce(F.sum(F.col("score") - threshold), F.lit(0.0))
    n_exceedances, total_excess = (
        scores.filter(F.col("score") > threshold).agg(F.count("*"), excess).first()
    )
    decay = round(min((n_exceedances + 1) / (total_excess + 1), 1.0), 6)
    return NullDistribution(
        (n_exceedances + 1) / (n_words + 1) * math.exp(decay * threshold), decay
    )


def _fit_platt_scaling(
    held_out: DataFrame, null_distribution: NullDistribution
) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope on log evidence, binned to the nearest 0.01."""
    evidence_bin = F.round(
        F.log1p(null_distribution.evidence(F.col("segments"), F.col("n_words"))), 2
    )
    bins = (
        held_out.groupBy(evidence_bin).agg(F.count("*"), F.count_if("toxic")).collect()
    )
    # Add a few clean pseudo-documents with no evidence to keep scores low on small training sets.
    log_evidence, doc_counts, toxic_counts = np.array(
        [(0, 8, 0), *sorted(bins)], float
    ).T
    n_toxic = toxic_counts.sum()
    n_clean = (doc_counts - toxic_counts).sum()
    targets = toxic_counts * (n_toxic + 1) / (n_toxic + 2) + (
        doc_counts - toxic_counts
    ) / (n_clean + 2)
    features = np.stack([np.ones_like(log_evidence), log_evidence])
    weights = np.zeros(2)
    # A fixed bound on the Hessian converges more slowly than Newton's method, but never overshoots.
    inv_hessian_bound = np.linalg.pinv(features * doc_counts / 4 @ features.T)
    for _ in range(2000):
        weights += (
            inv_hessian_bound
            @ features
            @ (targets - doc_counts / (1 + np.exp(-weights @ features)))
        )
    return float(weights[0]), max(float(weights[1]), 0.0)


def _compute_minhash_bands(rows: pa.RecordBatch) -> dict[str, object]:
    """Compute LSH bands of two shingle MinHashes each. Near duplicates very likely share a band."""
    words = TokenizedTexts.of(rows["text"])
    padded_positions = np.arange(len(words.codes)) + words.owners * _SHINGLE_OFFSETS[-1]
    padded_hashes = np.zeros(
        len(padded_positions) + rows.num_rows * _SHINGLE_OFFSETS[-1], np.uint64
    )
    padded_hashes[padded_positions] = words.hashes()
    shingles = hash_word_patterns(padded_hashes, _SHINGLE_OFFSETS)[padded_positions]
    signatures = np.full((2 * _NUM_BANDS, rows.num_rows), 2**64 - 1, np.uint64)
    for minhashes in signatures:
        shingles = hash_word_patterns(shingles, [0])
        np.minimum.at(minhashes, words.owners, shingles)
    bands = (
        signatures[0::2]
        + signatures[1::2]
        + np.arange(_NUM_BANDS, dtype=np.uint64)[:, None]
    )
    text_indices = np.tile(np.arange(rows.num_rows), _NUM_BANDS)
    key_columns = {
        name: rows[name].take(text_indices) for name in ("document", "toxic")
    }
    return {**key_columns, "band": bands.ravel().view(np.int64)}


def _count_words(rows: pa.RecordBatch) -> dict[str, object]:
    words = TokenizedTexts.of(rows["text"])
    word_text_keys, term_counts = np.unique(
        words.codes * np.int64(rows.num_rows) + words.owners, return_counts=True
    )
    codes, text_indices = np.divmod(word_text_keys, rows.num_rows)
    key_columns = {name: rows[name].take(text_indices) for name in ("fold", "toxic")}
    counts = (
        pa.table({"code": codes, "uses": term_counts, **key_columns})
        .group_by(["code", *key_columns], use_threads=False)
        .aggregate([("uses", "count"), ("uses", "sum")])
    )
    code, fold, toxic, doc_counts, term_counts = (
        column.combine_chunks() for column in counts.columns
    )
    return {
        "word": words.vocabulary.take(code),
        "fold": fold,
        "toxic": toxic,
        "docs": doc_counts,
        "uses": term_counts,
    }


def _scan_held_out(
    lexicons: Broadcast[list[Lexicon]], rows: pa.RecordBatch
) -> dict[str, object]:
    toxic, n_words, segments = [], [], []
    for fold, lexicon in enumerate(lexicons.value):
        fold_rows = rows.filter(pc.equal(rows["fold"], fold))
        words = TokenizedTexts.of(fold_rows["text"])
        toxic += fold_rows["toxic"].to_pylist()
        n_words += words.counts.tolist()
        segments += iter_text_segments(words, lexicon)
    return {"toxic": toxic, "n_words": n_words, "segments": segments}
