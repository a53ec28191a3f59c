"""Queries that apply each corpus operator to its full input table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm import bpe, decontamination, licenses, lines, quality, simhash, urls
from tallyweave.llm.toxicity import score_toxicity
from tallyweave.llm.toxicity_training import train_toxicity
from tallyweave.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
URL_LIST = (
    urls.ListRule(urls.ALLOW, "com", "/"),
    urls.ListRule(urls.BLOCK, "example.com", "/en/"),
    urls.ListRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.ListRule(urls.BLOCK, "net", "/es/"),
    urls.ListRule(urls.BLOCK, "net", "/fr/"),
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(name: str = TOKENIZER, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and report its location."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using the allow/block list results as labels for rule mining."""
    pages = load(spark, data_dir, "pages")
    return urls.judge_urls(
        pages, URL_LIST, urls.mine_rules(urls.apply_list_rules(pages, URL_LIST))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses referenced in each document."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of the ids from training."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        load(spark, data_dir, "documents"), get_tokenizer_path(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    docs = load(spark, data_dir, "documents")
    return lines.remove_duplicate_lines(docs.select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, with flags for failing a base rule and being kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(
        load(spark, data_dir, "documents"), report=metric_names
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )
