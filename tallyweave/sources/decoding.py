"""Executor-side ingestion: decode each file's bytes into data rows and a validation result."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from itertools import islice

import pyarrow as pa

from tallyweave.feeds import Feed
from tallyweave.functions.text import NO_BREAK_SPACE, WHITESPACE
from tallyweave.sources.xlsx import MissingSheetError, iter_sheet_rows

OK = "ok"
UNKNOWN_FEED = "unknown_feed"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMNS = "missing_columns"

Records = Iterator[tuple[int, dict[int, str]]]

_ROWS_PER_BATCH = 10_000
# Captures an optional quoted part, the unquoted remainder, and the terminating tab or line ending.
_TSV_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"?)?([^\t\n]*?)(\t|\r?\n|\r?\Z)')


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    feeds: Mapping[str, Feed],
    na_values: Collection[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield the data rows of each valid file, and one validation result row for every file."""
    null_values = {"", *na_values}
    for batch in batches:
        for row_index in range(batch.num_rows):
            (file,) = batch.slice(row_index, 1).to_pylist()
            content = file.pop("file_bytes")
            feed = feeds.get(file["feed"])
            validation = {"status": UNKNOWN_FEED}
            row_batches = []
            try:
                if feed:
                    validation, row_batches = _decode_file(
                        file, content, feed, null_values, schema
                    )
            except MissingSheetError:
                validation = {"status": MISSING_SHEET}
            except MemoryError:
                raise
            except Exception:
                # The zip, XML and text decoders raise many exception types on corrupt input.
                validation = {"status": UNREADABLE}
            yield from row_batches
            yield pa.RecordBatch.from_pylist(
                [{"row_count": 0, **file, **validation}], schema
            )


def tsv_records(content: bytes) -> Records:
    """Yield each record's number and its fields keyed by position, skipping empty lines."""
    record_number, fields = 0, []
    for match in _TSV_FIELD.finditer(content.decode("utf-8-sig").removesuffix("\n")):
        quoted, unquoted, terminator = match.groups()
        if fields or match[0] != terminator or terminator == "\t":
            fields.append(quoted.replace('""', '"') + unquoted if quoted else unquoted)
        if fields and terminator != "\t":
            record_number += 1
            yield record_number, dict(enumerate(fields, start=1))
            fields = []


def _decode_file(
    file: dict,
    content: bytes | None,
    feed: Feed,
    null_values: set[str],
    schema: pa.Schema,
) -> tuple[dict, list[pa.RecordBatch]]:
    """Decode and validate one file, buffering rows until EOF in case it is truncated."""
    if not content:
        raise EOFError("the file is empty")
    records = (
        tsv_records(content)
        if feed.sheet is None
        else iter_sheet_rows(content, feed.sheet)
    )
    available_columns: list[str] = []
    positions: dict[str, int] = {}

    def iter_data_rows() -> Iterator[dict]:
        lineage = {name: file.get(name) for name in ("file_id", "exported_at", "feed")}
        for line_number, raw_cells in records:
            non_null = {
                pos: text for pos, text in raw_cells.items() if text not in null_values
            }
            if line_number == feed.header_row:
                for position, header in _parse_headers(non_null, feed):
                    available_columns.append(header)
                    positions.setdefault(header, position)
                continue
            cells = {
                header: non_null[pos]
                for header, pos in positions.items()
                if pos in non_null
            }
            if not cells.keys().isdisjoint(feed.headers):
                yield {**lineage, "line_number": line_number, "cells": cells}

    rows, batches = iter_data_rows(), []
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        batches.append(pa.RecordBatch.from_pylist(chunk, schema))
    missing_columns = [header for header in feed.headers if header not in positions]
    validation = {
        "missing_columns": missing_columns,
        "available_columns": available_columns,
    }
    if missing_columns:
        return {**validation, "status": MISSING_COLUMNS}, []
    return {**validation, "status": OK, "row_count": sum(map(len, batches))}, batches


def _parse_headers(cells: Mapping[int, str], feed: Feed) -> Iterator[tuple[int, str]]:
    for position, text in sorted(cells.items()):
        header = text.strip(WHITESPACE)
        if feed.no_break_headers:
            header = header.replace(NO_BREAK_SPACE, " ")
        if header:
            yield position, header
