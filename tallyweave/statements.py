"""Reference SQL statements for validating query results with DuckDB.

Each statement is a file in the ``sql`` directory next to its query's code, and may select from the
raw tables and from any other statement by file name. They favor readability over scalability.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_MACRO_CALL_PATTERN = re.compile(
    r"\b(trimmed|read_number|read_time|read_day_first)\((\w+)\)"
)
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]+"
# Parsing macros available to the statements. CELL is the placeholder for the argument.
_SQL_MACROS = {
    "trimmed": f"regexp_replace(coalesce(CELL, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "read_number": (
        r"TRY_CAST(regexp_extract(CELL, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
        r"[\t-\r ]*$', 1) AS DECIMAL(20, 4))"
    ),
    "read_time": (
        r"CASE WHEN regexp_full_match(CELL, '[\t-\r ]*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d"
        r"(:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)?[\t-\r ]*') "
        r"THEN TRY_CAST(regexp_extract(CELL, '[\d-]{10}([ T][\d:.]+)?') AS TIMESTAMP) END"
    ),
    "read_day_first": (
        r"CASE WHEN regexp_full_match(CELL, '\d\d?/\d\d?/\d\d \d\d?:\d\d?') "
        r"THEN try_strptime(CELL, '%d/%m/%y %H:%M') END"
    ),
}


def build_statement(name: str) -> str:
    """Build the named statement over the raw tables, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in _files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _MACRO_CALL_PATTERN.sub(_expand_macro, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match[str]) -> str:
    macro_name, column = call.groups()
    return _SQL_MACROS[macro_name].replace("CELL", column)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
