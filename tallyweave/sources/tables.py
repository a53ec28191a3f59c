"""Read job inputs from Parquet tables or export files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import FEEDS, FeedExports, Feed, FeedPaths
from tallyweave.operators.rows import conform_columns, union_all
from tallyweave.session import run_concurrently
from tallyweave.sources.folders import scan_exports
from tallyweave.sources.time_layouts import with_iso_times

_EXPORT_SUFFIXES = (".xlsx", ".xlsm", ".txt", ".tsv")


def conform_to_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's column names. Raises if ``row_id`` or a feed column is missing."""
    return conform_columns(raw_df, feed.headers, ["row_id", *feed.cells], feed.table)


def read_feed(
    spark: SparkSession,
    feed: Feed,
    path: str,
    lenient: bool = False,
    only_files: Sequence[str] | None = None,
) -> DataFrame:
    """Read a feed's raw rows from a Parquet table or from its export files.

    Raises if the path or a required column is missing, so that a job fails before it writes.
    ``lenient`` makes the feed's detail columns optional and fills missing ones with nulls.
    ``only_files`` restricts a Parquet read to the given file URIs.
    """
    optional_cols = feed.details if lenient else ()
    required_feed = replace(
        feed, headers={h: c for h, c in feed.headers.items() if c not in optional_cols}
    )
    raw_df = _read_any(spark, required_feed, path, only_files)
    raw_df = conform_columns(
        raw_df, feed.headers, ["row_id", *required_feed.cells], path
    )

    null_cols = {
        name: F.lit(None).cast("string")
        for name in optional_cols
        if name not in raw_df.columns
    }
    return with_iso_times(raw_df.withColumns(null_cols) if null_cols else raw_df, feed)


def read_exports(
    spark: SparkSession, inputs: FeedPaths, lenient: bool = False
) -> FeedExports:
    """Read all four feeds concurrently with ``read_feed``."""
    reads = [
        partial(read_feed, spark, feed, path, lenient)
        for feed, path in zip(FEEDS, inputs)
    ]
    return FeedExports(*run_concurrently(spark, reads))


def fingerprint_inputs(spark: SparkSession, inputs: FeedPaths) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten.

    Only file metadata is read.
    """
    listings = [
        list_files(spark, path).select(
            F.xxhash64(F.lit(feed.name), "path", "length", "modificationTime").alias(
                "mark"
            )
        )
        for feed, path in zip(FEEDS, inputs)
    ]
    file_count, checksum = (
        union_all(listings).agg(F.count("*"), F.hex(F.bit_xor("mark"))).first()
    )
    return f"{file_count} files, {checksum}"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of an input's files."""
    return spark.read.format("binaryFile").load(path).drop("content")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def table_locations(data_dir: str) -> FeedPaths:
    """Return the paths of the four raw tables in ``data_dir``."""
    return FeedPaths(*(table_path(data_dir, feed.table) for feed in FEEDS))


def load_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load one feed's raw table from ``data_dir``."""
    return read_feed(spark, feed, table_path(data_dir, feed.table))


def load_exports(spark: SparkSession, data_dir: str) -> FeedExports:
    """Load the four raw tables from ``data_dir``."""
    return read_exports(spark, table_locations(data_dir))


def _read_any(
    spark: SparkSession, feed: Feed, path: str, only_files: Sequence[str] | None
) -> DataFrame:
    is_export = F.lower(F.regexp_extract("path", r"\.\w+$", 0)).isin(*_EXPORT_SUFFIXES)
    if (
        not path.endswith(".parquet")
        and not list_files(spark, path).filter(is_export).isEmpty()
    ):
        return scan_exports(spark, path, feed)
    df = spark.read.parquet(path)
    return (
        df
        if only_files is None
        else df.filter(F.col("_metadata.file_path").isin(only_files))
    )
