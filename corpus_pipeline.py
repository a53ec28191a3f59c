"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.bpe import encode_documents
from tallyweave.llm.decontamination import drop_contaminated
from tallyweave.llm.lines import drop_duplicate_lines
from tallyweave.llm.quality import drop_low_quality
from tallyweave.llm.queries import load, get_tokenizer_path
from tallyweave.llm.simhash import drop_near_duplicates
from tallyweave.workspace import LoopState


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left empty, and recompute ``n_chars`` if present."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and round-trip decoded text."""
    encoded_df = encode_documents(docs, get_tokenizer_path(), round_trip=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor only
    reruns tasks of the current stage.
    """
    (_, first_stage), *remaining_stages = STAGES
    corpus = LoopState(
        first_stage(spark, load(spark, sf_dir, "documents"), sf_dir), "corpus"
    )
    for _, stage in remaining_stages:
        corpus.replace(stage(spark, corpus.rows, sf_dir))
    return corpus.rows
