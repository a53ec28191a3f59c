"""Write and read reports, where a report is a set of named tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType, TimestampNTZType

from tallyweave.functions.times import format_datetime
from tallyweave.operators.rows import quoted
from tallyweave.session import SMALL_SPLIT_BYTES, run_concurrently
from tallyweave.sources.commits import CommitLog

FORMATS = ("parquet", "csv")
SUMMARY_TABLE = "Summary"
CLEAN_DATA_TABLE = "Clean_Data"

# Standard CSV that preserves whitespace and line breaks. Null is an empty field; '' is quoted.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    # Labels and dates fit a small dictionary. IDs are smaller and faster without dictionary encoding.
    "parquet.dictionary.page.size": 2**14,
    # An input split is never smaller than a row group.
    "parquet.block.size": SMALL_SPLIT_BYTES,
}


class SavedReport:
    """A snapshot of the latest committed report in a directory, taken at construction time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._commit = CommitLog(spark, path).latest

    @property
    def tables(self) -> list[str]:
        """The table names, or an empty list if no run has been committed."""
        return list(self._commit.get("tables", ()))

    @property
    def label(self) -> str | None:
        """The label saved with the report to identify its inputs."""
        return self._commit.get("label")

    def location(self, table: str) -> str:
        """Return the directory containing a table's data files."""
        if table not in self.tables:
            raise FileNotFoundError(
                f"{self._path} has no finished {table}; found {self.tables}"
            )
        return f"{self._path}/{self._commit['run']}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table using its saved schema."""
        location = self.location(table)
        schema = self._commit["tables"][table]
        return _read(
            self._spark, location, self._commit["format"], StructType.fromJson(schema)
        )


class ReportDraft:
    """A report staged under ``path``. It is not visible to readers until it is published."""

    def __init__(self, spark: SparkSession, path: str, format: str = "parquet") -> None:
        if format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
        self._spark = spark
        self._path = path
        self._format = format
        self._log = CommitLog(spark, path)
        self._run = f"run-{self._log.next_version()}"
        self._schemas: dict[str, StructType] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table immediately and read it back so other tables can be derived from it."""
        is_csv = self._format == "csv"
        location = f"{self._path}/{self._run}/{name}"
        df = _nested_columns_to_json(df) if is_csv else df
        df.write.save(
            location, self._format, **(_CSV_OPTIONS if is_csv else _PARQUET_OPTIONS)
        )
        self._schemas[name] = df.schema
        return _read(self._spark, location, self._format, df.schema)

    def publish(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> SavedReport:
        """Write any of ``tables`` not yet written, then commit, replacing any previous report."""
        pending = [name for name in tables if name not in self._schemas]
        run_concurrently(
            self._spark, [partial(self.write, name, tables[name]) for name in pending]
        )
        schemas = {name: self._schemas[name].jsonValue() for name in tables}
        commit = {
            "run": self._run,
            "format": self._format,
            "label": label,
            "tables": schemas,
        }
        self._log.commit(commit)
        return SavedReport(self._spark, self._path)


def write_report(
    tables: Mapping[str, DataFrame],
    path: str,
    format: str = "parquet",
    label: str | None = None,
) -> SavedReport:
    """Write ``tables`` under ``path``, replacing any previous report once all writes succeed."""
    spark = next(iter(tables.values())).sparkSession
    return ReportDraft(spark, path, format).publish(tables, label)


def read_report(
    spark: SparkSession, path: str, table: str = CLEAN_DATA_TABLE, as_text: bool = False
) -> DataFrame:
    """Read one table of the latest committed report under ``path``, optionally as strings."""
    df = SavedReport(spark, path).read(table)
    return to_text(df) if as_text else df


def to_text(df: DataFrame) -> DataFrame:
    """Cast all columns to strings: amounts to four decimal places, timestamps to the second."""
    columns = []
    for field in df.schema:
        col = quoted(field.name)
        is_timestamp = isinstance(field.dataType, TimestampNTZType)
        columns.append(
            (format_datetime(col) if is_timestamp else col.cast("string")).alias(
                field.name
            )
        )
    return df.select(*columns)


def _read(
    spark: SparkSession, location: str, format: str, schema: StructType
) -> DataFrame:
    reader = spark.read.schema(schema)
    if format == "parquet":
        return reader.parquet(location)
    # Spark reads a quoted '' as null unless nullValue is a sentinel that never occurs in the data.
    return reader.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex).csv(location)


def _nested_columns_to_json(df: DataFrame) -> DataFrame:
    nested_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    return df.withColumns({name: F.to_json(quoted(name)) for name in nested_cols})
