"""Normalize an export's schema and filter its rows before parsing values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import NO_BREAK_SPACE, WHITESPACE

# The value that marks an export's footer row.
FOOTER_LABEL = "Total"
_INGEST_METADATA_COLUMNS = ("row_id", "exported_at", "file_id", "line_number")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(
        self, source: str, missing: Sequence[str], found: Sequence[str]
    ) -> None:
        super().__init__(
            f"{source} lacks the columns {list(missing)}; found {list(found)}"
        )


def quoted(name: str) -> Column:
    """Return the column called ``name``, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "The input"
) -> None:
    """Raise ``MissingColumnsError`` unless the schema has every required column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing, df.columns)


def conform_columns(
    df: DataFrame,
    column_mapping: Mapping[str, str],
    required: Iterable[str],
    source: str = "The input",
) -> DataFrame:
    """Trim the headers, apply ``column_mapping`` and check for the ``required`` columns.

    Unmapped columns are kept. Among duplicate headers, the leftmost keeps the name and the rest
    get a numeric suffix.
    """
    headers = [
        header.strip(WHITESPACE).replace(NO_BREAK_SPACE, " ") for header in df.columns
    ]
    target_names = [column_mapping.get(header, header) for header in headers]
    position_by_name: dict[str, int] = {}
    for position, name in sorted(
        enumerate(target_names), key=lambda item: item[1] not in column_mapping.values()
    ):
        position_by_name.setdefault(name.lower(), position)
    columns = [
        name if position_by_name[name.lower()] == position else f"{name}_{position + 1}"
        for position, name in enumerate(target_names)
    ]
    conformed = df if columns == df.columns else df.toDF(*columns)
    require_columns(conformed, required, source)
    return conformed


def with_derived_columns(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Add derived columns, renaming any conflicting input column with a numeric suffix."""
    used_names = {name.lower() for name in (*derived, *df.columns)}
    columns = []
    for position, name in enumerate(df.columns, start=1):
        if name.lower() in map(str.lower, derived):
            while name.lower() in used_names:
                name = f"{name}_{position}"
        columns.append(name)
    return (df if columns == df.columns else df.toDF(*columns)).withColumns(
        dict(derived)
    )


def has_any_cell(columns: Iterable[str]) -> Column:
    """Return whether any of ``columns`` is non-null."""
    return reduce(operator.or_, (quoted(column).isNotNull() for column in columns))


def is_footer(column: str, label: str = FOOTER_LABEL) -> Column:
    """Return whether ``column`` exactly equals the footer label, using a null-safe comparison."""
    return F.col(column).eqNullSafe(label)


def drop_blank_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where all ``columns`` are null. Defaults to all non-metadata columns."""
    return df.filter(
        has_any_cell(columns or df.drop(*_INGEST_METADATA_COLUMNS).columns)
    )


def drop_total_rows(df: DataFrame, column: str, label: str = FOOTER_LABEL) -> DataFrame:
    """Drop footer total rows to avoid double counting."""
    return df.filter(~is_footer(column, label))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
