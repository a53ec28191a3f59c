"""Versioned Parquet tables with exactly-once batch writes.

A batch (delivery) writes only the rows that it adds or changes. A single commit publishes them
across all tables in the directory and marks the batch as applied. Only one writer per directory is
supported at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.filesystem import FileSystem
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.rows import quoted, union_all
from tallyweave.operators.skew import null_safe_join
from tallyweave.session import run_concurrently
from tallyweave.sources.commits import CommitLog
from tallyweave.workspace import short_lived_copies

_VERSION_COLUMN = "table_version"
_BUCKET_COLUMN = "key_bucket"
_TOMBSTONE_COLUMN = "is_removed"


class Change(NamedTuple):
    """A batch's changes to one table. Create it with ``append`` or ``upsert``."""

    rows: DataFrame
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    found_by: Sequence[str] = ()


Changes = Mapping[str, Change]


def append(
    df: DataFrame, partition_by: Sequence[str] = (), found_by: Sequence[str] = ()
) -> Change:
    """Build a change that appends ``df``. ``found_by`` is the lookup key for ``read_matching``."""
    return Change(df, (), partition_by, found_by)


def upsert(
    df: DataFrame,
    keys: Sequence[str],
    remove_if: str | None = None,
    partition_by: Sequence[str] = (),
    found_by: Sequence[str] | None = None,
) -> Change:
    """Build a change that upserts one row per key, or deletes it if column ``remove_if`` is true.

    The lookup key ``found_by`` defaults to ``keys``. A key's ``partition_by`` and ``found_by``
    values must never change.
    """
    if remove_if:
        df = df.withColumnRenamed(remove_if, _TOMBSTONE_COLUMN)
    else:
        df = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
    return Change(df, keys, partition_by, keys if found_by is None else found_by)


class TableStore:
    """Versioned storage for one job's tables.

    A table is a list of versions. Keyed tables are merged on read, keeping the latest row per key.
    At ``max_versions``, the latest versions are compacted with all older ones of similar size, so a
    row is rewritten only a logarithmic number of times. A version larger than ``bucket_bytes`` is
    hash-bucketed by lookup key to that target size, and lookups read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_versions: int = 16,
        bucket_bytes: int = 2**26,
    ) -> None:
        self.spark, self.folder = spark, folder
        self._max_versions = max_versions
        self._bucket_bytes = bucket_bytes
        self._files = FileSystem(spark, folder)
        self._log = CommitLog(spark, folder)

    @property
    def deliveries(self) -> int:
        """The number of batches committed so far."""
        return self._log.latest.get("deliveries", 0)

    @property
    def tables(self) -> list[str]:
        """The names of the tables with at least one committed batch."""
        return list(self._tables)

    @property
    def _tables(self) -> dict[str, dict]:
        return self._log.latest.get("tables", {})

    def has_applied(self, batch_id: str) -> bool:
        """Return whether the batch has already been committed.

        The latest batch is recorded in its commit, and each earlier one has a marker file.
        """
        is_latest = batch_id == self._log.latest.get("delivery")
        return is_latest or self._files.exists(self._receipt(batch_id))

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's current snapshot.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``, or
        raise if ``like`` is not given.
        """
        if name not in self._tables:
            if like is None:
                raise FileNotFoundError(
                    f"{self.folder} has no table {name}; found {self.tables}"
                )
            return self.spark.createDataFrame([], like.schema).limit(0)
        metadata = self._tables[name]
        return _get_current_snapshot(
            metadata, self._scan(metadata, metadata["versions"])
        )

    def read_matching(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``lookup_df`` on the table's ``found_by`` columns."""
        if name not in self._tables:
            return self.read(name, like=lookup_df)
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        keys = metadata["found_by"]
        keys_df = lookup_df.select(
            *(F.col(key).cast(schema[key].dataType) for key in keys)
        )
        max_buckets = max(version["buckets"] for version in metadata["versions"])
        buckets = None
        if max_buckets > 1:
            buckets = [
                row[0]
                for row in keys_df.select(_hash_bucket(keys, max_buckets))
                .distinct()
                .collect()
            ]
        candidates_df = self._scan(metadata, metadata["versions"], buckets)
        return _get_current_snapshot(
            metadata, null_safe_join(candidates_df, keys_df.distinct(), keys, "semi")
        )

    def apply(self, batch_id: str, merge: Callable[[], Changes]) -> bool:
        """Commit the changes returned by ``merge``, unless ``batch_id`` was already applied."""
        if self.has_applied(batch_id):
            return False
        with short_lived_copies():
            changes = merge()
            version = self._log.next_version()
            writes = [
                partial(self._changed, name, changes[name], version) for name in changes
            ]
            tables = self._tables | dict(
                zip(changes, run_concurrently(self.spark, writes))
            )
        previous_id = self._log.latest.get("delivery")
        if previous_id is not None and not self._files.exists(
            self._receipt(previous_id)
        ):
            self._files.publish_text(self._receipt(previous_id), previous_id)
        self._log.commit(
            {"delivery": batch_id, "deliveries": self.deliveries + 1, "tables": tables}
        )
        return True

    def _changed(self, name: str, change: Change, version: str) -> dict:
        """Write a table's next version, compacting if needed, and return its commit metadata."""
        metadata = {
            "name": name,
            "schema": change.rows.schema.jsonValue(),
            **{field: list(getattr(change, field)) for field in Change._fields[1:]},
        }
        versions = list(self._tables.get(name, {}).get("versions", ()))
        if len(versions) >= max(self._max_versions, 2):
            to_compact = [versions.pop(), versions.pop()]
            while versions and versions[-1]["bytes"] <= 2 * sum(
                v["bytes"] for v in to_compact
            ):
                to_compact.append(versions.pop())
            df = self._scan(metadata, to_compact)
            if change.keys:
                # Retain tombstones while an older version may still contain the deleted key.
                df = _get_latest_records(metadata, df).filter(
                    ~F.col(_TOMBSTONE_COLUMN) | bool(versions)
                )
            df = df.drop(_VERSION_COLUMN).hint("rebalance", *change.partition_by)
            versions.append(self._write(metadata, df, f"{version}-folded"))
        return {
            **metadata,
            "versions": [
                *versions,
                self._write(metadata, change.rows, f"{version}-new"),
            ],
        }

    def _write(self, metadata: dict, df: DataFrame, version: str) -> dict:
        df.write.partitionBy(*metadata["partition_by"]).parquet(
            self._location(metadata, version)
        )
        size = self._files.size(self._location(metadata, version))
        version_info = {"name": version, "bytes": size, "buckets": 1}
        if size <= self._bucket_bytes or not metadata["found_by"]:
            return version_info
        # Power-of-two bucket counts let bucket IDs be mapped between versions with a modulo.
        num_buckets = 2 ** (size // self._bucket_bytes).bit_length()
        df = self._scan(metadata, [version_info]).drop(_VERSION_COLUMN)
        df = df.withColumn(
            _BUCKET_COLUMN, _hash_bucket(metadata["found_by"], num_buckets)
        ).repartition(_BUCKET_COLUMN)
        writer = df.write.partitionBy(_BUCKET_COLUMN, *metadata["partition_by"])
        writer.parquet(self._location(metadata, f"{version}-cut"))
        return {"name": f"{version}-cut", "bytes": size, "buckets": num_buckets}

    def _scan(
        self,
        metadata: dict,
        versions: Sequence[dict],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"]).add(_VERSION_COLUMN, "string")
        dfs = []
        for num_buckets in {version["buckets"] for version in versions}:
            paths = [
                self._location(metadata, v["name"])
                for v in versions
                if v["buckets"] == num_buckets
            ]
            if buckets is not None and num_buckets > 1:
                bucket_dirs = {
                    f"{_BUCKET_COLUMN}={bucket % num_buckets}" for bucket in buckets
                }
                paths = [
                    f"{p}/{name}"
                    for p in paths
                    for name in bucket_dirs & {*self._files.names(p)}
                ]
            base_path = f"{self.folder}/{metadata['name']}"
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            dfs.append(df.select(*map(quoted, schema.names)))
        return union_all(dfs)

    def _location(self, metadata: dict, version: str) -> str:
        return f"{self.folder}/{metadata['name']}/{_VERSION_COLUMN}={version}"

    def _receipt(self, batch_id: str) -> str:
        return f"{self.folder}/_applied/{hashlib.sha256(batch_id.encode()).hexdigest()}"


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def _get_current_snapshot(metadata: dict, df: DataFrame) -> DataFrame:
    if metadata["keys"]:
        df = _get_latest_records(metadata, df) if len(metadata["versions"]) > 1 else df
        df = df.filter(~F.col(_TOMBSTONE_COLUMN))
    return df.drop(_VERSION_COLUMN, _TOMBSTONE_COLUMN)


def _get_latest_records(metadata: dict, df: DataFrame) -> DataFrame:
    """Return the latest record for each key.

    The deduplication key includes the partition columns so filters on them push down to the scan.
    """
    keys = list(dict.fromkeys([*metadata["keys"], *metadata["partition_by"]]))
    return dedup_keep_first(df, keys, [F.desc(_VERSION_COLUMN)])
