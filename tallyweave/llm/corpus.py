"""The corpus schema shared by all operators, and helpers for processing it in Spark tasks.

A corpus has an integer ``doc_id`` and a ``text`` column. Both are nullable and need not be unique.
Null text is treated as an empty string. Rows with the same ID and text are duplicates of one
document, while rows that share only an ID are distinct documents. Documents are ordered by ID,
nulls first. Other columns are never read, so their names cannot collide with an operator's columns.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.session import configured
from tallyweave.workspace import materialize_result

DOCUMENT_TYPE = "struct<doc_id: long, text_hash: long>"

Columns = dict[str, object]
Value = TypeVar("Value")

_SLICE_BYTES = 2**19
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the non-null ``document`` key, ``text`` as valid UTF-8, and any ``extra_cols``."""
    return docs.select(_document_key(), valid_utf8_text().alias("text"), *extra_cols)


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(_text())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all input columns in ``row`` to avoid collisions."""
    return docs.select(_document_key(), F.struct("*").alias("row"))


def map_text_batches(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns | Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to slices of each Arrow batch on the executors.

    ``func`` returns a dict of columns matching ``schema``, or an iterable of such dicts. Each slice
    holds about 512 KiB of ``text``, or one longer text, which bounds memory use regardless of
    Spark's batch size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_batch_by_size(
                batch, pc.binary_length(batch["text"]), _SLICE_BYTES
            ):
                result = func(rows)
                for columns in [result] if isinstance(result, dict) else result:
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return texts.mapInArrow(process_partition, schema)


def slice_batch_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices whose row ``sizes``, excluding the first row, sum to less than ``limit``."""
    cumulative_sizes = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_sizes // limit, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
        yield batch.slice(start, stop - start)


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_PickledWithCode(cloudpickle.dumps(value)))


def settled(docs: DataFrame, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of a multi-job computation and clean up its intermediate files.

    Shuffle files are deleted as soon as each job finishes. This is safe because the jobs exchange
    intermediate results through the shared directory.
    """
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(build, purpose)


class _PickledWithCode(NamedTuple):
    pickled: bytes

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (self.pickled,)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _document_key() -> Column:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(_text()).alias("text_hash")).alias("document")
