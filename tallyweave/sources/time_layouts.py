"""Parse non-ISO timestamps in exports.

A layout is a date format such as ``d/M/yyyy``, optionally followed by a time of day, or any other
Spark datetime pattern. Layouts set in the session config apply wherever the library ingests rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import Feed
from tallyweave.functions.times import parse_with_format, parse_timestamp
from tallyweave.operators.rows import quoted
from tallyweave.operators.skew import salted_lookup_join

# Additional timestamp layouts, separated by semicolons, such as "M/d/yyyy;dd.MM.yyyy".
TIME_FORMATS_SETTING = "spark.tallyweave.timeFormats"
ISO_LAYOUT = "iso"


def get_configured_layouts(spark: SparkSession) -> list[str]:
    """Return the layouts from the session config, in priority order."""
    return [
        layout
        for layout in spark.conf.get(TIME_FORMATS_SETTING, "").split(";")
        if layout
    ]


def with_iso_times(df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize timestamps matching a configured layout to ISO format. Supports streaming input.

    Batch input with a ``file_id`` column is parsed with one layout per file, as selected by
    ``parse_times_per_file``. Otherwise, each value is parsed with the first layout that matches.
    """
    layouts = get_configured_layouts(df.sparkSession)
    for time_col in feed.iso_times if layouts else ():
        if "file_id" in df.columns and not df.isStreaming:
            parsed_df = parse_times_per_file(df, time_col, layouts, "_read")
            df = parsed_df.withColumn(
                time_col, F.coalesce(F.col("_read.time").cast("string"), time_col)
            )
            df = df.drop("_read")
        else:
            ts = parse_timestamp(time_col, layouts)
            df = df.withColumn(time_col, F.coalesce(ts.cast("string"), time_col))
    return df


def parse_times_per_file(
    df: DataFrame, time_col: str, layouts: Sequence[str], output_col: str
) -> DataFrame:
    """Parse ``time_col`` into ``output_col``, a struct of ``time`` and ``layout``.

    ISO timestamps are always parsed as ISO. Other values use the layout that parses the most
    non-ISO values in their file, with ties going to the first layout. For example, 3/4/2025 is
    parsed day-first if its file also contains 25/4/2025. Both fields are null if parsing fails.
    """
    iso_ts = parse_timestamp(time_col)
    candidates = [parse_with_format(time_col, layout) for layout in layouts]
    match_counts = F.array(*(F.count(candidate) for candidate in candidates)).cast(
        "array<long>"
    )
    best_index = (F.array_position(match_counts, F.array_max(match_counts)) - 1).alias(
        "_winner"
    )
    file_layouts_df = df.filter(iso_ts.isNull()).groupBy("file_id").agg(best_index)

    selected_ts = [
        F.when(F.col("_winner") == index, ts) for index, ts in enumerate(candidates)
    ]
    ts_by_layout = dict(zip((ISO_LAYOUT, *layouts), (iso_ts, *selected_ts)))
    layout = F.coalesce(
        *(F.when(ts.isNotNull(), label) for label, ts in ts_by_layout.items())
    )
    parsed = F.struct(
        F.coalesce(iso_ts, *selected_ts).alias("time"), layout.alias("layout")
    )
    parsed_df = salted_lookup_join(df, file_layouts_df, ["file_id"]).withColumn(
        output_col, parsed
    )
    return parsed_df.select(*map(quoted, df.columns), output_col)
