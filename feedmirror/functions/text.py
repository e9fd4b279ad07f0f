"""Clean and parse manually maintained text: blanks, flags, integers, key lists and error messages."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Control table flag values that are parsed as true.
TRUE_FLAG_VALUES = ("1", "true", "t", "yes", "y")

# Maximum error message lengths for the control table and for report previews.
MAX_MESSAGE_LENGTH = 4000
PREVIEW_LENGTH = 180


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches the regular expression."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_one_of(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals one of the given ASCII strings, ignoring case."""
    return is_full_match(text, "(?i)" + "|".join(map(re.escape, values)))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or all whitespace. Never returns null."""
    return F.isnull(text) | is_full_match(text, r"\p{IsWhite_Space}*+")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def cleaned(text: ColumnOrName, default: str | None = None) -> Column:
    """Return the trimmed text, or ``default`` if it is blank."""
    value = null_if_empty(trimmed(text))
    return value if default is None else F.coalesce(value, F.lit(default))


def to_flag(text: ColumnOrName, default: bool) -> Column:
    """Parse a boolean flag: true for ``TRUE_FLAG_VALUES``, ``default`` for null, and false otherwise."""
    return F.coalesce(is_one_of(trimmed(text), *TRUE_FLAG_VALUES), F.lit(default))


def to_long(text: ColumnOrName, default: int) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Returns ``default`` for any other input."""
    number = trimmed(text)
    return F.coalesce(
        F.when(is_full_match(number, r"[+-]?\d+"), number.try_cast("bigint")),
        F.lit(default),
    )


def drop_blanks(names: ColumnOrName) -> Column:
    """Trim each name in an array and drop the blank ones."""
    return F.filter(F.transform(names, trimmed), lambda name: name != "")


def split_keys(text: ColumnOrName) -> Column:
    """Split a list of key columns on ``;`` if present, otherwise on ``,``. Returns an empty array for null."""
    keys_str = F.coalesce(text, F.lit(""))
    return drop_blanks(
        F.when(keys_str.contains(";"), F.split(keys_str, ";")).otherwise(
            F.split(keys_str, ",")
        )
    )


def join_keys(keys: ColumnOrName) -> Column:
    """Format key columns as a comma-separated string for the control table. Returns null if there are none."""
    return null_if_empty(F.array_join(drop_blanks(keys), ","))


def clipped(message: ColumnOrName) -> Column:
    """Truncate an error message to the control table's length limit. Returns null if it is empty."""
    return null_if_empty(F.substring(message, 1, MAX_MESSAGE_LENGTH))


def preview(message: ColumnOrName) -> Column:
    """Collapse whitespace to single spaces and truncate long messages with ``...``. Returns '' for null."""
    line = F.trim(
        F.regexp_replace(F.coalesce(message, F.lit("")), r"\p{IsWhite_Space}+", " ")
    )
    truncated = F.concat(F.substring(line, 1, PREVIEW_LENGTH), F.lit("..."))
    return F.when(F.length(line) > PREVIEW_LENGTH, truncated).otherwise(line)
