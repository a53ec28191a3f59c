"""String expressions for trimming, prefixes, payment references and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NO_BREAK_SPACE = "\xa0"

# The pattern and typical length of a contract number such as 519-K-23566850, and the delimiter
# that separates it from the memo in a journal description.
CONTRACT_PATTERN = r"\p{Nd}{3}-[A-Za-z]-\p{Nd}+"
CONTRACT_LENGTH = 14
MEMO_SEPARATOR = "::"

KEY_SEPARATOR = "|"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def or_empty(column: Column | str) -> Column:
    """Cast to string, replacing null with ``''``."""
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def strip_text(column: Column | str) -> Column:
    """Cast to string and trim leading and trailing whitespace; null becomes ``''``."""
    text = as_column(column).cast("string")
    # Fast path: trimming by a character set costs ten times as much as checking if it is needed.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.coalesce(
        F.when(is_trimmed, text), F.btrim(text, F.lit(WHITESPACE)), F.lit("")
    )


def clean_text(column: Column | str) -> Column:
    """Apply ``strip_text`` and replace inner non-breaking spaces with regular spaces."""
    return F.replace(strip_text(column), F.lit(NO_BREAK_SPACE), F.lit(" "))


def text_prefix(column: Column | str, n: int = CONTRACT_LENGTH) -> Column:
    """Return the first ``n`` characters, by default a journal description's contract number."""
    return F.substring(column, 1, n)


def extract_reference(
    column: Column | str, pattern: str = CONTRACT_PATTERN, sep: str = MEMO_SEPARATOR
) -> Column:
    """Extract the uppercased payment reference from a journal description.

    Use the first match of ``pattern`` before the memo, falling back to all text before the memo
    so that lines such as bank charges still get a key.
    """
    prefix = clean_text(F.substring_index(column, sep, 1))
    return F.upper(F.coalesce(F.regexp_substr(prefix, F.lit(pattern)), prefix))


def normalize_alphanumeric(column: Column | str) -> Column:
    """Keep only ASCII letters and digits, uppercased, so manually entered references match."""
    return F.upper(F.regexp_replace(column, "[^A-Za-z0-9]+", ""))


def recon_key(*parts: Column | str) -> Column:
    """Build a row's composite key within its source. Null and empty parts keep their position."""
    return F.concat_ws(KEY_SEPARATOR, *map(or_empty, parts))
