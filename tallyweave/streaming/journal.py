"""Deduplicate journal lines as ledger exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweave.feeds import GL
from tallyweave.functions.times import to_period
from tallyweave.plans.gl import DUPLICATE_KEY, journal_lines
from tallyweave.sources.store import Changes, TableStore, append
from tallyweave.streaming.repeats import PERIOD_COLUMN, deduplicate_against_store
from tallyweave.streaming.runner import read_feed_stream, start_merge_query

JOURNAL_LINES_TABLE = "journal_lines"


def start_gl_dedup(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends journal lines, dropping duplicates however late they arrive.

    Lines must be delivered in file order.
    """
    lines = journal_lines(read_feed_stream(spark, GL, inbox)).withColumn(
        PERIOD_COLUMN, to_period("gl_date")
    )
    return start_merge_query(lines, output, _append_new_lines, every)


def _append_new_lines(store: TableStore, lines: DataFrame) -> Changes:
    deduped_df = deduplicate_against_store(
        store, JOURNAL_LINES_TABLE, lines, DUPLICATE_KEY
    )
    return {JOURNAL_LINES_TABLE: append(deduped_df, partition_by=[PERIOD_COLUMN])}
