"""Atomic output: data is written to new directories, then published by a numbered commit file.

Readers use only the latest commit, so partial writes are never visible and the previous output
stays readable if a run fails. Nothing is overwritten or deleted. Superseded directories serve as
the audit trail, and cleanup is left to the storage retention policy.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from tallyweave.filesystem import FileSystem


class CommitLog:
    """Commit log for an output directory. ``latest`` is the latest commit's content, or ``{}``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._folder = f"{output_dir}/_commits"
        self._files = FileSystem(spark, output_dir)
        names = [
            name for name in self._files.names(self._folder) if name.endswith(".json")
        ]
        self._number = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )
        self.latest = (
            json.loads(self._files.read_text(self._file(self._number))) if names else {}
        )

    def next_version(self) -> str:
        """Generate a data version name that sorts last and does not collide with aborted runs."""
        return f"{self._number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, content: dict) -> None:
        """Publish ``content`` as the latest commit. Fails if another writer committed first."""
        self._files.publish_text(self._file(self._number + 1), json.dumps(content))
        self._number += 1
        self.latest = content

    def _file(self, commit_number: int) -> str:
        return f"{self._folder}/{commit_number:08d}.json"
