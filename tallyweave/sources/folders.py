"""Read a feed's exports directly from a file, directory or glob.

All cells are returned as strings, and ``row_id`` is ordered by file path, then line number.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import GL, Feed
from tallyweave.operators.ordered import running_count, with_window_measures
from tallyweave.operators.rows import MissingColumnsError
from tallyweave.sources.decoding import MISSING_COLUMNS
from tallyweave.sources.delimited import decode_text_files
from tallyweave.sources.delivered import DEFAULT_NA_VALUES, DecodedFiles, decode_files
from tallyweave.workspace import materialize

Columns = Sequence[str] | Mapping[str, str]

# Maximum number of columns in an Excel worksheet.
_MAX_HEADERS = 16_384


class UnusableExportError(ValueError):
    """Raised when an export file cannot be read in its feed's format."""


def scan_exports(
    spark: SparkSession,
    path: str,
    feed: Feed,
    na_values: Collection[str] = DEFAULT_NA_VALUES,
    keep_others: bool = True,
) -> DataFrame:
    """Decode every file under ``path`` as ``feed``, raising an error if any file is invalid.

    If ``keep_others`` is set, columns not defined by the feed are also returned, named by header.
    Zero-byte files are skipped, as in all Spark readers.
    """
    files = spark.read.format("binaryFile").load(path)
    files = files.withColumn("file_name", F.col("_metadata.file_path"))
    names = files.select("file_name")
    measures = {"file_id": running_count(F.lit(True))}
    file_ids = materialize(
        with_window_measures(names, [], ["file_name"], measures, ["file_name"]),
        "file-ids",
    )
    if feed.sheet is None:
        decoded = decode_text_files(path, file_ids, feed, na_values)
    else:
        workbooks = files.withColumnRenamed("content", "file_bytes").join(
            file_ids, "file_name"
        )
        workbooks = workbooks.withColumn("feed", F.lit(feed.name))
        decoded = decode_files(workbooks, [feed], na_values).saved()
    _raise_on_unusable_file(decoded)
    return decoded.raw(feed, _get_extra_headers(decoded, feed) if keep_others else ())


def scan_workbooks(
    spark: SparkSession,
    path: str,
    columns: Columns,
    sheet: str | int = 0,
    header_row: int = 1,
    na_values: Collection[str] = DEFAULT_NA_VALUES,
) -> DataFrame:
    """Read ``columns`` (headers, or headers mapped to names) from one sheet of each workbook."""
    feed = _build_workbook_feed(columns, sheet, header_row)
    return scan_exports(spark, path, feed, na_values, keep_others=False)


def scan_with_preamble(
    spark: SparkSession, path: str, columns: Columns, skip_rows: int = GL.header_row - 1
) -> DataFrame:
    """Read each workbook's first sheet, skipping ``skip_rows`` preamble rows (counting empty ones)."""
    return scan_workbooks(spark, path, columns, header_row=skip_rows + 1)


def scan_workbooks_with_text_ids(
    spark: SparkSession, path: str, id_columns: Columns, sheet: str | int
) -> DataFrame:
    """Read all columns of a sheet, requiring ``id_columns`` to be present.

    Identifiers keep leading zeros. Numeric ones are formatted without an exponent or ``.0`` suffix.
    """
    return scan_exports(
        spark, path, _build_workbook_feed(id_columns, sheet, header_row=1)
    )


def scan_tsv(
    spark: SparkSession, path: str, na_values: Collection[str] = DEFAULT_NA_VALUES
) -> DataFrame:
    """Read TSV files of any size in parallel splits, using each file's headers as column names."""
    return scan_exports(spark, path, Feed("text", {}), na_values)


def _build_workbook_feed(columns: Columns, sheet: str | int, header_row: int) -> Feed:
    headers = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    return Feed("workbook", headers, sheet, header_row, no_break_headers=True)


def _raise_on_unusable_file(decoded: DecodedFiles) -> None:
    rejected = decoded.rejected().orderBy("file_id").first()
    if rejected is None:
        return
    if rejected.status == MISSING_COLUMNS:
        missing = rejected.missing_columns.split("|")
        available = rejected.available_columns.split("|")
        raise MissingColumnsError(rejected.file_name, missing, available)
    raise UnusableExportError(f"{rejected.file_name}: {rejected.status}")


def _get_extra_headers(decoded: DecodedFiles, feed: Feed) -> list[str]:
    headers = {row.header for row in decoded.headers().take(_MAX_HEADERS + 1)}
    if len(headers) > _MAX_HEADERS:
        raise UnusableExportError(
            f"The files have more than {_MAX_HEADERS} different headers."
        )
    return sorted(headers - set(feed.headers))
