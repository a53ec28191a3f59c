"""Load delivered files into the raw tables of a data directory for use by queries and merges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import FEEDS, Feed
from tallyweave.filesystem import FileSystem
from tallyweave.functions.money import or_zero
from tallyweave.operators.ordered import (
    excluding_current_row,
    running_sum,
    with_window_measures,
)
from tallyweave.operators.skew import null_safe_join, salted_lookup_join
from tallyweave.session import run_concurrently
from tallyweave.sources.decoding import OK
from tallyweave.sources.delivered import (
    CONTENT_KEY,
    DecodedFiles,
    decode_files,
    deduplicate_files,
    read_delivered_files,
    with_verdicts,
)
from tallyweave.sources.tables import table_path
from tallyweave.workspace import materialize, short_lived_copies

LOAD_LOG = "load_log"
_ROW_POSITION_COLUMNS = ["file_id", "line_number"]


def run_raw_table_load(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Append rows from new, valid files to the four raw tables in the data directory ``output``.

    Returns the load log, which holds every file's validation result. A duplicate file is logged
    with the ``first_file_id`` of its original and adds no rows. ``row_id`` continues from the
    previous load, ordered by ``file_id`` and ``line_number``. Files are logged after their rows are
    written, and a rerun after an interrupted load appends only the missing rows.
    """
    log_path = table_path(output, LOAD_LOG)
    new_files_df = read_delivered_files(spark, files)
    log_df = _read_parquet_if_exists(spark, log_path)
    with short_lived_copies():
        if log_df is None:
            unique_files_df, max_row_id = deduplicate_files(new_files_df), 0
        else:
            new_files_df = new_files_df.join(log_df, "file_id", "anti")
            unique_files_df = null_safe_join(
                deduplicate_files(new_files_df), log_df, CONTENT_KEY, "anti"
            )
            (max_row_id,) = log_df.agg(or_zero(F.max("last_row_id"))).first()
        decoded = decode_files(new_files_df, chosen=unique_files_df).saved()
        ranges = materialize(_compute_row_id_ranges(decoded, max_row_id), "row-ids")
        run_concurrently(
            spark,
            [
                partial(_append_raw_rows, decoded, ranges, feed, output)
                for feed in FEEDS
            ],
        )

        results_df = decoded.verdicts()
        if log_df is not None:
            previous_df = log_df.filter("file_id = first_file_id").select(
                *results_df.columns
            )
            results_df = results_df.unionByName(previous_df)
        new_log_df = with_verdicts(new_files_df, results_df).join(
            ranges.drop("offset"), "file_id", "left"
        )
        new_log_df.write.parquet(log_path, mode="append")
    return spark.read.parquet(log_path)


def get_rejected_files(log_df: DataFrame) -> DataFrame:
    """Return the rejected files in a load log, with the rejection reason."""
    return log_df.filter(F.col("status") != OK).select(
        "file_id", "file_name", "status", "missing_columns"
    )


def _compute_row_id_ranges(decoded: DecodedFiles, max_row_id: int) -> DataFrame:
    """Compute the per-file ``offset`` that converts line numbers to row ids."""
    line_counts_df = (
        decoded.decoded.groupBy("file_id")
        .agg(F.max("line_number").alias("lines"))
        .dropna()
    )
    measures = {"earlier": excluding_current_row(running_sum("lines"))}
    cumulative_df = with_window_measures(
        materialize(line_counts_df, "file-lengths"),
        [],
        ["file_id"],
        measures,
        ["file_id"],
    )
    offset = (F.col("earlier") + max_row_id).cast("long")
    return cumulative_df.select("file_id", offset, offset + F.col("lines")).toDF(
        "file_id", "offset", "last_row_id"
    )


def _append_raw_rows(
    decoded: DecodedFiles, ranges: DataFrame, feed: Feed, output: str
) -> None:
    path = table_path(output, feed.table)
    with_offsets_df = salted_lookup_join(
        decoded.raw(feed), ranges, ["file_id"], "inner", _ROW_POSITION_COLUMNS
    )
    row_id = (F.col("offset") + F.col("line_number")).alias("row_id")
    new_df = with_offsets_df.select(
        row_id, "exported_at", *feed.cells, *_ROW_POSITION_COLUMNS
    )
    if (existing_df := _read_parquet_if_exists(ranges.sparkSession, path)) is not None:
        (min_new_file_id,) = ranges.agg(F.min("file_id")).first()
        loaded_df = existing_df.filter(F.col("file_id") >= F.lit(min_new_file_id))
        new_df = new_df.join(loaded_df, _ROW_POSITION_COLUMNS, "anti").select(
            *new_df.columns
        )
    new_df.write.parquet(path, mode="append")


def _read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    has_files = any(
        name.endswith(".parquet") for name in FileSystem(spark, path).names(path)
    )
    return spark.read.parquet(path) if has_files else None
