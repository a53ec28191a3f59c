"""Validate and decode a table of delivered files.

The table has one row per file: ``file_id`` (arrival order), ``exported_at``, ``feed``,
``file_name`` and ``file_bytes``. Invalid files get an error status and never block the others.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyweave.feeds
from tallyweave.feeds import FEEDS, FeedExports, Feed
from tallyweave.functions.text import or_empty
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.rows import require_columns
from tallyweave.operators.skew import salted_lookup_join
from tallyweave.session import shuffle_partitions
from tallyweave.sources import decoding, xlsx
from tallyweave.sources.decoding import OK
from tallyweave.sources.time_layouts import with_iso_times
from tallyweave.workspace import materialize

# Cell values treated as null on an exact match. These are the pandas reader defaults.
DEFAULT_NA_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

FILES_TABLE = "export_files"
FILE_COLUMNS = ("file_id", "exported_at", "feed", "file_name", "file_bytes")
CONTENT_KEY = ("feed", "digest")
_DECODED_SCHEMA = """
    file_id bigint, feed string, file_name string, digest string,
    status string, missing_columns array<string>, available_columns array<string>, row_count bigint,
    line_number bigint, cells map<string, string>
"""
_LINEAGE_COLUMNS = ("exported_at", "file_id", "line_number")
_LINES_PER_FILE = 10**10

# Pickle the decoder modules by value so executors do not need this package installed.
for _module in (tallyweave.feeds, xlsx, decoding):
    cloudpickle.register_pickle_by_value(_module)


@dataclass(frozen=True)
class DecodedFiles:
    """Views over one decoding pass: a validation result per file and the rows of valid files."""

    decoded: DataFrame

    def saved(self) -> DecodedFiles:
        """Return a materialized copy so that multiple views share a single decoding pass."""
        return DecodedFiles(materialize(self.decoded, "decoded-files"))

    def verdicts(self) -> DataFrame:
        """Return one validation result per file, with its status, headers and data row count."""
        array_columns = ("missing_columns", "available_columns")
        delimited_columns = {name: F.array_join(name, "|") for name in array_columns}
        validations = self.decoded.where(F.col("status").isNotNull())
        return validations.drop("exported_at", "line_number", "cells").withColumns(
            delimited_columns
        )

    def rejected(self) -> DataFrame:
        """Return the validation results of invalid files."""
        return self.verdicts().where(F.col("status") != OK).drop("row_count")

    def headers(self) -> DataFrame:
        """Return the distinct ``header`` names across all files."""
        return self.decoded.select(
            F.explode("available_columns").alias("header")
        ).distinct()

    def rows(self, feed: Feed, extra_headers: Sequence[str] = ()) -> DataFrame:
        """Return a feed's columns as strings, with the source ``file_id`` and ``line_number``."""
        return self._select(feed, extra_headers, ["file_id", "line_number"])

    def raw(self, feed: Feed, extra_headers: Sequence[str] = ()) -> DataFrame:
        """Return ``rows`` with a ``row_id`` in file order, and ``exported_at`` if available.

        ``row_id`` is the file ID followed by the line number padded to ten digits.
        """
        row_id = F.col("file_id").cast("decimal(20,0)") * _LINES_PER_FILE + F.col(
            "line_number"
        )
        lineage_columns = [
            name for name in _LINEAGE_COLUMNS if name in self.decoded.columns
        ]
        return self._select(
            feed, extra_headers, [row_id.alias("row_id"), *lineage_columns]
        )

    def exports(self) -> FeedExports:
        """Return the raw rows of all four feeds, parsing timestamps with the configured formats."""
        return FeedExports(*(with_iso_times(self.raw(feed), feed) for feed in FEEDS))

    def _select(
        self, feed: Feed, extra_headers: Sequence[str], leading_columns: list
    ) -> DataFrame:
        column_mapping = {
            **feed.headers,
            **{header: header for header in extra_headers},
        }
        cells = [
            F.col("cells")[header].alias(name)
            for header, name in column_mapping.items()
        ]
        is_feed_row = (F.col("feed") == feed.name) & F.col("line_number").isNotNull()
        return self.decoded.where(is_feed_row).select(*leading_columns, *cells)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of delivered files."""
    files = spark.read.parquet(path)
    require_columns(files, FILE_COLUMNS, path)
    return files


def decode_files(
    files: DataFrame,
    feeds: Iterable[Feed] = FEEDS,
    na_values: Collection[str] = DEFAULT_NA_VALUES,
    chosen: DataFrame | None = None,
) -> DecodedFiles:
    """Decode files in parallel, resolving columns by header name in each file.

    Files are repartitioned first, since the shuffle is cheap compared to decoding. ``chosen``, an
    optional subset of ``deduplicate_files`` output, filters them in a join that reuses the shuffle.
    """
    partitioned = files.repartition(shuffle_partitions(files.sparkSession), "file_id")
    if chosen is None:
        partitioned = with_digest(partitioned)
    else:
        partitioned = partitioned.join(
            chosen.select("file_id", "digest").hint("shuffle_hash"), "file_id"
        )
    export_time_fields = [
        field for field in files.schema if field.name == "exported_at"
    ]
    schema = StructType([*StructType.fromDDL(_DECODED_SCHEMA), *export_time_fields])
    decode = partial(
        decoding.decode_batches,
        feeds={feed.name: feed for feed in feeds},
        na_values=na_values,
        schema=to_arrow_schema(schema),
    )
    projected = partitioned.select(
        "digest", *(name for name in FILE_COLUMNS if name in files.columns)
    )
    return DecodedFiles(projected.mapInArrow(decode, schema))


def validate_files(files: DataFrame) -> DecodedFiles:
    """Run ``decode_files`` and keep only the validation results. Files are still read in full."""
    return DecodedFiles(decode_files(files).decoded.where(F.col("status").isNotNull()))


def with_verdicts(files: DataFrame, validations: DataFrame) -> DataFrame:
    """Join each file to the validation result of its first copy, identified by ``first_file_id``."""
    digests = with_digest(files).select("file_id", "file_name", *CONTENT_KEY)
    lookup = validations.drop("file_name").withColumnRenamed("file_id", "first_file_id")
    return salted_lookup_join(
        digests, lookup, CONTENT_KEY, "inner", identity=["file_id"]
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add a non-null SHA-256 content ``digest`` to detect duplicate files regardless of name."""
    return files.withColumn("digest", or_empty(F.sha2("file_bytes", 256)))


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by feed and content, returning each earliest copy's ID, feed and digest."""
    digests = with_digest(files).select("file_id", *CONTENT_KEY)
    return dedup_keep_first(digests, CONTENT_KEY, ["file_id"])
