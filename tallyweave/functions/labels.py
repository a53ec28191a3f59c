"""Labels and match status descriptions used in reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.text import as_column, strip_text

# Journal sources, grouped into system-generated and manually entered.
MANUAL = "Manual"
JOURNAL_SOURCE_GROUPS = {
    "Auto": ("TASHEEL", "TAQSEET2", "AutoCopy"),
    MANUAL: ("Manual", "Spreadsheet"),
}

# Presence label for a key in all sources, then per-style templates for a key in one or several.
IN_ALL_SOURCES = "Matched in All Reports"
PRESENCE_TEMPLATES = {
    "long": (
        "Completely Not Matched - Available only in %s",
        "Partial Match - Available in %s but Not Available in %s",
    ),
    "short": (
        "Available only in %s",
        "Available in %s but Not Available in %s",
    ),
}

# Chain matching labels: for a single link, and for the whole chain.
MATCHED = "Matched"
NOT_MATCHED = "Not Matched"
FULLY_MATCHED = "Fully Matched"
NOT_FULLY_MATCHED = "Partially/Not Matched"


def map_labels(column: Column | str, labels: Mapping[str, str]) -> Column:
    """Map each value to its label, or to null if it is not in ``labels``."""
    lookup = F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))
    return F.try_element_at(lookup, as_column(column))


def group_source(
    column: Column | str, groups: Mapping[str, Sequence[str]] = JOURNAL_SOURCE_GROUPS
) -> Column:
    """Map a journal source to its group, falling back to the trimmed source name."""
    source = strip_text(column)
    source_to_group = {
        member: group for group, members in groups.items() for member in members
    }
    return F.coalesce(map_labels(source, source_to_group), source)


def count_available_sources(flags: Iterable[Column | str]) -> Column:
    """Count how many of the 0/1 presence ``flags`` are set."""
    return reduce(operator.add, map(as_column, flags))


def describe_match(flags: Mapping[str, Column | str], style: str = "long") -> Column:
    """Describe which sources contain a key and which are missing it.

    ``flags`` maps source names, in display order, to 0/1 presence columns.
    """
    single_source_template, partial_match_template = PRESENCE_TEMPLATES[style]

    def concat_source_names(flag_value: int) -> Column:
        names = [
            F.when(as_column(flag) == flag_value, name) for name, flag in flags.items()
        ]
        return F.concat_ws(" and ", *names)

    count = count_available_sources(flags.values())
    present = concat_source_names(1)
    missing = concat_source_names(0)
    return (
        F.when(count == len(flags), IN_ALL_SOURCES)
        .when(count == 1, F.format_string(single_source_template, present))
        .otherwise(F.format_string(partial_match_template, present, missing))
    )


def match_flag(matched_key: Column | str) -> Column:
    """Label a chain link as matched if the joined row's key is neither null nor empty."""
    return F.when(as_column(matched_key) != "", MATCHED).otherwise(NOT_MATCHED)


def overall_status(flags: Iterable[Column | str]) -> Column:
    """Label a chain as fully matched if all of its links are matched."""
    all_matched = reduce(operator.and_, (as_column(flag) == MATCHED for flag in flags))
    return F.when(all_matched, FULLY_MATCHED).otherwise(NOT_FULLY_MATCHED)
