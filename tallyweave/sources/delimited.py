"""Distributed parsing of TSV files of any size, using the same rules as for delivered files.

Spark's CSV reader cannot split files with multiline quoted fields and assumes all files share one
schema, so files are read as text lines using normal input splits. Whether a line starts inside
quotes depends on all preceding lines. Each split is therefore evaluated for both initial quote
states, and a prefix scan over the split summaries resolves the actual one. Two-element arrays are
indexed by initial state: 0 for outside quotes and 1 for inside.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweave.feeds import Feed
from tallyweave.functions.money import or_zero
from tallyweave.functions.text import strip_text
from tallyweave.operators.rows import union_all
from tallyweave.sources.decoding import MISSING_COLUMNS, OK, UNREADABLE
from tallyweave.sources.delivered import DecodedFiles
from tallyweave.workspace import materialize, materialize_result

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_TERMINATED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^\t]*+\t'
_ENDS_IN_QUOTES = rf'\A(?:{_TERMINATED_FIELD})*+"{_QUOTED_CONTENT}\z'
# Matches a tab, an optional quoted part, and the unquoted remainder up to the next tab.
_FIELD = rf'\t(?:"({_QUOTED_CONTENT})"?)?+([^\t]*+)'
_SPLIT_KEYS = ["file_id", "split"]


def decode_text_files(
    path: str, files: DataFrame, feed: Feed, na_values: Collection[str]
) -> DecodedFiles:
    """Decode the TSV files under ``path``. ``files`` maps each ``file_name`` to its ``file_id``."""

    def decode() -> DataFrame:
        records = materialize(_parse_records(path, files, na_values), "text-records")
        validations = materialize(
            _validate_files(records, files, feed), "text-verdicts"
        )
        decoded = union_all(
            [validations.drop("headers"), _records_to_rows(records, validations, feed)]
        )
        return decoded.withColumn("feed", F.lit(feed.name))

    return DecodedFiles(materialize_result(decode, "decoded-files"))


def _parse_records(
    path: str, files: DataFrame, na_values: Collection[str]
) -> DataFrame:
    """Parse lines into records with a ``line_number``, ``fields`` and an ``is_utf8`` flag."""
    lines = _read_numbered_lines(path, files)
    text = F.col("text")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", text)))["text"]
    multiline_records = lines.filter("not is_whole").groupBy("file_id", "line_number")
    multiline_records = multiline_records.agg(
        F.array_join(sorted_lines, "\n").alias("text")
    )

    def parse_field(quoted: Column, unquoted: Column) -> Column:
        value = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)
        return F.when(~value.isin("", *na_values), value)

    parts = (
        F.regexp_extract_all(F.concat(F.lit("\t"), text), F.lit(_FIELD), n)
        for n in (1, 2)
    )
    return union_all([lines.filter("is_whole"), multiline_records]).select(
        "file_id",
        "line_number",
        F.zip_with(*parts, parse_field).alias("fields"),
        F.is_valid_utf8(text).alias("is_utf8"),
    )


def _read_numbered_lines(path: str, files: DataFrame) -> DataFrame:
    """Read the lines that belong to records, tagging each with its record's ``line_number``."""
    text = F.col("value")
    variants = (text, F.concat(F.lit('"'), text))
    lines = files.sparkSession.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        text,
        F.array(*(line.rlike(_ENDS_IN_QUOTES).cast("int") for line in variants)).alias(
            "effect"
        ),
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    is_non_empty = ~text.isin("", "\r")
    record_counts = (
        F.count_if(is_non_empty & (F.col("before")[n] == 0)).over(split_window)
        for n in (0, 1)
    )
    lines = _with_quote_state(lines.join(files, "file_name"), split_window)
    lines = materialize(
        lines.withColumn("begun", F.array(*record_counts)), "text-lines"
    )

    end_state = F.max_by(F.struct(F.col("after").alias("effect"), "begun"), "line")
    splits = (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(end_state.alias("last"))
        .select(*_SPLIT_KEYS, "last.*")
    )
    # The window input is already aggregated to one row per split.
    file_window = Window.partitionBy("file_id").orderBy("split")
    start_state = F.col("start")
    offset = F.sum(F.col("begun")[start_state]).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = _with_quote_state(splits, file_window).withColumn(
        "start", F.col("before")[0]
    )
    splits = splits.select(*_SPLIT_KEYS, start_state, or_zero(offset).alias("earlier"))

    starts_in_quotes = F.col("before")[start_state] == 1
    ends_in_quotes = F.col("after")[start_state] == 1
    return (
        lines.join(materialize(splits, "text-splits"), _SPLIT_KEYS)
        .filter(starts_in_quotes | is_non_empty)
        .select(
            *_SPLIT_KEYS,
            "line",
            (F.col("earlier") + F.col("begun")[start_state]).alias("line_number"),
            (~starts_in_quotes & ~ends_in_quotes).alias("is_whole"),
            F.when(
                text.endswith("\r") & ~ends_in_quotes, F.left(text, F.length(text) - 1)
            )
            .otherwise(text)
            .alias("text"),
        )
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each row: 1 inside quotes, 0 outside.

    A row's ``effect`` sets, toggles or preserves the state. The current state is therefore the last
    state set (or the initial state if none was), inverted once for each subsequent toggle.
    """
    from_outside = F.col("effect")[0]
    from_inside = F.col("effect")[1]
    toggles = F.col("flips")
    last_set = F.last(
        F.when(from_outside == from_inside, from_outside + toggles), True
    ).over(window)
    end_states = (
        ((F.coalesce(last_set, F.lit(start)) + toggles) % 2).cast("int")
        for start in (0, 1)
    )
    return (
        transitions.withColumn(
            "flips", F.count_if(from_outside > from_inside).over(window)
        )
        .withColumn("after", F.array(*end_states))
        .withColumn("before", F.coalesce(F.lag("after").over(window), F.lit([0, 1])))
    )


def _validate_files(records: DataFrame, files: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's validation result and its trimmed ``headers`` in column order."""
    header_records = records.filter("line_number = 1").select("file_id", "fields")
    non_utf8_files = (
        records.filter("not is_utf8").select("file_id", "is_utf8").distinct()
    )
    headers = F.coalesce(
        F.transform("fields", lambda header: strip_text(header)), _string_array([])
    )
    missing_columns = F.array_except(_string_array(feed.headers), headers)
    status = (
        F.when(~F.col("is_utf8"), UNREADABLE)
        .when(F.size(missing_columns) > 0, MISSING_COLUMNS)
        .otherwise(OK)
    )
    return (
        files.join(header_records, "file_id", "left")
        .join(non_utf8_files, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            status.alias("status"),
            missing_columns.alias("missing_columns"),
            F.array_remove(headers, "").alias("available_columns"),
            headers.alias("headers"),
        )
    )


def _records_to_rows(
    records: DataFrame, validations: DataFrame, feed: Feed
) -> DataFrame:
    """Build ``cells`` by header for records with a non-null feed column (any column if none is set)."""
    names = F.array_distinct("available_columns")
    positions = F.transform(
        names, lambda name: F.array_position("headers", name).cast("int")
    )
    layouts = validations.filter(F.col("status") == OK).select(
        "file_id", names, positions
    )
    values = F.transform(
        "places", lambda position: F.try_element_at("fields", position)
    )
    cells = F.map_filter(
        F.map_from_arrays("names", values), lambda _, value: value.isNotNull()
    )
    expected_headers = _string_array(feed.headers) if feed.headers else F.col("names")
    return (
        records.filter("line_number > 1")
        .join(layouts.toDF("file_id", "names", "places"), "file_id")
        .filter(F.arrays_overlap(F.map_keys(cells), expected_headers))
        .select("file_id", "line_number", cells.alias("cells"))
    )


def _string_array(values: Collection[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
