"""Data quality checks to run on raw exports before relying on reconciliation results."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN, FeedExports, Feed
from tallyweave.functions.money import (
    or_zero,
    to_amount,
    total,
    try_formatted_number,
    try_number,
)
from tallyweave.functions.text import strip_text
from tallyweave.functions.times import parse_day_first, parse_timestamp
from tallyweave.operators.rows import has_any_cell, is_footer, union_all
from tallyweave.operators.skew import with_group_stats
from tallyweave.operators.summaries import aggregate_rows
from tallyweave.plans.gl import DUPLICATE_KEY, clean_gl, gl_report_lines, journal_lines
from tallyweave.sources.time_layouts import parse_times_per_file

# Expected type and parser for each typed column, keyed by feed name.
_COLUMN_PARSERS = {
    GL.name: {
        "debit": ("number", try_number),
        "credit": ("number", try_number),
        "gl_date": ("time", parse_timestamp),
    },
    CHECKOUT.name: {
        "amount": ("number", try_number),
        "action_date_utc": ("time", parse_timestamp),
    },
    TXN.name: {
        "amount": ("number", try_number),
        "is_way4_posted": ("number", try_number),
        "created": ("time", parse_timestamp),
    },
    CMS.name: {
        "settl_amount": ("number", try_formatted_number),
        "trans_date": ("time", parse_day_first),
    },
}


def unreadable_cells(exports: FeedExports) -> DataFrame:
    """Find non-blank amounts, statuses and timestamps that cleaning silently sets to 0 or null."""
    return union_all(map(_find_unreadable_cells, exports, FEEDS))


def gl_footer_check(raw: DataFrame) -> DataFrame:
    """Validate each GL export's line totals against its footer to detect missing lines."""
    footer_condition = is_footer("invoice_description")
    rows = raw.select(
        "exported_at",
        footer_condition.alias("is_footer"),
        (has_any_cell(GL.cells) & ~footer_condition).alias("is_line"),
        to_amount("debit").alias("debit"),
        to_amount("credit").alias("credit"),
    )
    line_condition = F.col("is_line")
    footer_condition = F.col("is_footer")
    export_totals = rows.groupBy("exported_at").agg(
        F.count_if(line_condition).alias("line_count"),
        total("debit", line_condition).alias("line_debit"),
        total("credit", line_condition).alias("line_credit"),
        F.when(F.bool_or(footer_condition), total("debit", footer_condition)).alias(
            "footer_debit"
        ),
        F.when(F.bool_or(footer_condition), total("credit", footer_condition)).alias(
            "footer_credit"
        ),
    )
    status = (
        F.when(F.col("footer_debit").isNull(), "no_footer")
        .when(
            F.expr("footer_debit = line_debit and footer_credit = line_credit"),
            "balanced",
        )
        .otherwise("unbalanced")
    )
    return export_totals.withColumn("status", status)


def export_calendar(exports: FeedExports, as_of: str | None = None) -> DataFrame:
    """Return one row per feed and export date to detect missing or low-volume exports.

    ``missed_before`` counts exports missed since the previous export date, based on the feed's
    median interval. On a feed's last export date, ``missed_after`` counts those missed up to
    ``as_of``, which defaults to the latest date across all feeds. ``is_short`` flags dates with
    less than half the feed's median row count for that weekday.
    """
    arrivals = union_all(
        raw.select(
            F.lit(feed.name).alias("feed"),
            F.col("exported_at").cast("date").alias("day"),
        )
        for feed, raw in zip(FEEDS, exports)
    )
    # These windows run after aggregation, on just one row per feed and calendar day.
    feed_window = Window.partitionBy("feed")
    weekday_window = Window.partitionBy("feed", F.dayofweek("day"))
    daily_counts = (
        arrivals.groupBy("feed", "day")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "gap", F.datediff("day", F.lag("day").over(feed_window.orderBy("day")))
        )
    )
    median_interval = F.median("gap").over(feed_window)
    missed_before = F.floor(F.col("gap") / median_interval) - 1
    end_date = (
        F.lit(as_of).cast("date") if as_of else F.max("day").over(Window.partitionBy())
    )
    days_since_last = F.when(
        F.col("day") == F.max("day").over(feed_window), F.datediff(end_date, "day")
    )
    median_row_count = F.median("row_count").over(weekday_window)
    return daily_counts.select(
        "feed",
        F.col("day").cast("string").alias("export_date"),
        "row_count",
        median_row_count.alias("usual_rows"),
        F.greatest(missed_before, F.lit(0)).alias("missed_before"),
        F.greatest(F.floor(days_since_last / median_interval), F.lit(0)).alias(
            "missed_after"
        ),
        (2 * F.col("row_count") < median_row_count).alias("is_short"),
    )


def file_times(exports: FeedExports, time_formats: Sequence[str]) -> DataFrame:
    """Return each workbook row's timestamp and the per-file format used to parse it.

    Footers are excluded. ``is_duplicate`` flags journal lines that deduplication would drop based
    on these timestamps.
    """
    results = []
    for feed, raw in zip(FEEDS, exports):
        for column in feed.iso_times:
            rows = raw.filter(~is_footer("invoice_description")) if feed is GL else raw
            rows = parse_times_per_file(rows, column, time_formats, "read")
            is_duplicate = F.lit(False)
            if feed is GL:
                lines = journal_lines(rows).withColumn(column, F.col("read.time"))
                rows = with_group_stats(
                    lines, DUPLICATE_KEY, {"kept_row_id": F.min("row_id")}
                )
                is_duplicate = F.col("row_id") != F.col("kept_row_id")
            lineage_columns = (F.lit(feed.name), "file_id", "line_number")
            results.append(
                rows.select(*lineage_columns, "read.time", "read.layout", is_duplicate)
            )
    output_columns = (
        "feed",
        "file_id",
        "line_number",
        "event_time",
        "layout",
        "is_duplicate",
    )
    return union_all(df.toDF(*output_columns) for df in results)


def column_profile(exports: FeedExports) -> DataFrame:
    """Compute exact null, blank, padded and distinct counts and max length per exported column."""
    return union_all(map(_profile_feed, exports, FEEDS))


def match_key_overlap(exports: FeedExports) -> DataFrame:
    """Measure the overlap between each processor identifier and the other sources' join keys.

    ``pair_count`` is the row count an inner join would produce, computed from per-value counts.
    """
    txn_keys = {name: (exports.txn, name) for name in ("contract_number", "way4_ref")}
    other_keys = {
        "gl_reference": (clean_gl(exports.gl), "reference"),
        "gl_first_14": (gl_report_lines(exports.gl), "description_first_14"),
        "checkout_reference": (exports.checkout, "reference"),
        "cms_target": (exports.cms, "target_number"),
    }
    join_keys = txn_keys | other_keys
    key_values = union_all(
        df.select(F.lit(key_name).alias("side"), strip_text(column).alias("value"))
        for key_name, (df, column) in join_keys.items()
    )
    value_counts = (
        key_values.filter(F.col("value") != "")
        .groupBy("value")
        .agg(
            *(
                F.count_if(F.col("side") == key_name).alias(key_name)
                for key_name in join_keys
            )
        )
    )
    row_specs = [
        {
            "txn_column": F.lit(txn_key),
            "other_column": F.lit(other_key),
            "txn_keys": F.count_if(F.col(txn_key) > 0),
            "other_keys": F.count_if(F.col(other_key) > 0),
            "shared_keys": F.count_if((F.col(txn_key) > 0) & (F.col(other_key) > 0)),
            "pair_count": or_zero(F.sum(F.col(txn_key) * F.col(other_key))),
        }
        for txn_key, other_key in product(txn_keys, other_keys)
    ]
    return aggregate_rows(value_counts, row_specs)


def _find_unreadable_cells(raw: DataFrame, feed: Feed) -> DataFrame:
    parse_errors = [
        F.when(
            parser(name).isNull() & (strip_text(name) != ""),
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(expected_type).alias("expected"),
                F.col(name).alias("raw_text"),
            ),
        )
        for name, (expected_type, parser) in _COLUMN_PARSERS[feed.name].items()
    ]
    return (
        raw.select("row_id", F.explode(F.array(*parse_errors)).alias("finding"))
        .filter(F.col("finding").isNotNull())
        .select(F.lit(feed.table).alias("table_name"), "row_id", "finding.*")
    )


def _profile_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    raw_value = F.col("cell")
    trimmed_value = F.col("value")
    value_stats = (
        raw.select(F.posexplode(F.array(*feed.cells)).alias("position", "cell"))
        .withColumn("value", strip_text(raw_value))
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("rows"),
            F.count(raw_value).alias("filled"),
            F.count_if(raw_value != trimmed_value).alias("changed"),
            F.max(F.length(raw_value)).alias("longest"),
        )
    )

    def build_metrics(position: int, name: str) -> dict[str, Column]:
        is_target_column = F.col("position") == position

        def sum_where(count: Column, condition: Column = is_target_column) -> Column:
            return or_zero(F.sum(F.when(condition, count)))

        return {
            "table_name": F.lit(feed.table),
            "column_name": F.lit(name),
            "row_count": sum_where(F.col("rows")),
            "null_count": sum_where(F.col("rows") - F.col("filled")),
            "blank_count": sum_where(
                F.col("filled"), is_target_column & (trimmed_value == "")
            ),
            "padded_count": sum_where(
                F.col("changed"), is_target_column & (trimmed_value != "")
            ),
            "distinct_count": F.count_if(is_target_column & (trimmed_value != "")),
            "max_length": or_zero(F.max(F.when(is_target_column, F.col("longest")))),
        }

    return aggregate_rows(
        value_stats, [build_metrics(*column) for column in enumerate(feed.cells)]
    )
