"""Replay historical data through a streaming job to populate or rebuild an output directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweave.operators.rows import union_all
from tallyweave.session import run_concurrently
from tallyweave.sources.store import TableStore
from tallyweave.workspace import temporary_folder


def backfill(
    start_job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    order_col: str,
    output: str,
    num_batches: int = 3,
) -> TableStore:
    """Replay ``tables`` through a streaming job in batches of ascending ``order_col``.

    Each table is written to its own inbox directory. The job is restarted for every batch and
    resumes from its checkpoint.
    """
    spark = tables[0].sparkSession
    if TableStore(spark, output).deliveries:
        raise FileExistsError(
            f"{output} already holds rows, which a backfill would count again."
        )
    with ExitStack() as stack:
        inboxes = [
            stack.enter_context(temporary_folder(spark, "inbox")) for _ in tables
        ]
        for range_filter in _build_range_filters(tables, order_col, num_batches):
            writes = [
                partial(df.filter(range_filter).write.parquet, inbox, mode="append")
                for df, inbox in zip(tables, inboxes)
            ]
            run_concurrently(spark, writes)
            start_job(spark, *inboxes, output).awaitTermination()
    return TableStore(spark, output)


def _build_range_filters(
    tables: Sequence[DataFrame], order_col: str, num_ranges: int
) -> list[Column]:
    """Build filters that split the rows into at most ``num_ranges`` ranges of similar size."""
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    values_df = union_all(df.select(order_col) for df in tables)
    upper_bounds = F.percentile_approx(order_col, quantiles, 100).cast("array<string>")
    data_type = values_df.schema[order_col].dataType

    filters, remainder_filter = [], F.lit(True)
    for upper_bound in dict.fromkeys(
        (values_df.agg(upper_bounds).first()[0] or [])[:-1]
    ):
        within_bound = F.col(order_col) <= F.lit(upper_bound).cast(data_type)
        filters.append(remainder_filter & within_bound)
        remainder_filter = ~within_bound
    return [*filters, remainder_filter]
