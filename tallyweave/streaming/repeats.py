"""Deduplicate streaming rows across micro-batches.

``dropDuplicates`` would keep every key in executor state indefinitely, shuffle all duplicates of a
row to one task and keep an arbitrary one. Instead, seen keys are stored in a table partitioned by
event month. A duplicate has the same date as its original, so each batch reads only the partitions
for the months it contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.skew import null_safe_join
from tallyweave.sources.store import TableStore

PERIOD_COLUMN = "period"


def deduplicate_against_store(
    store: TableStore, state_table: str, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch's first row for each key that is not already in ``state_table``."""
    deduplicated_df = dedup_keep_first(batch_df, keys)
    if state_table not in store.tables:
        return deduplicated_df
    periods = [
        row[PERIOD_COLUMN]
        for row in batch_df.select(PERIOD_COLUMN).distinct().collect()
    ]
    return null_safe_join(
        deduplicated_df,
        store.read(state_table).filter(F.col(PERIOD_COLUMN).isin(periods)),
        keys,
        "anti",
    )
