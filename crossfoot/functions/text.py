"""Column functions for normalizing string keys and ID lists.

*Empty* means null or ``''``, *blank* means empty after trimming, and a *placeholder* is blank or
``'-'``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossfoot.frames import column

# Characters with the Unicode White_Space property. Spark's built-in trim only strips ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PLACEHOLDER = "-"


def as_text(value: Column | str) -> Column:
    """Cast a value to string so that the number 101 and the string '101' match as keys."""
    return column(value).cast("string")


def trim(value: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(as_text(value), F.lit(WHITE_SPACE))


def remove_whitespace(value: Column | str) -> Column:
    """Remove all Unicode whitespace, including inside the string."""
    return F.regexp_replace(as_text(value), r"(?U)\s+", "")


def non_empty(value: Column | str) -> Column:
    """Return the value as a string, or null if it is empty."""
    return F.nullif(as_text(value), F.lit(""))


def first_non_empty(*values: Column | str) -> Column:
    """Return the first non-empty value, without trimming it."""
    return F.coalesce(*map(non_empty, values))


def scope_key(value: Column | str) -> Column:
    """Normalize a key for scope filtering: trim it and convert blanks to null."""
    return F.nullif(trim(value), F.lit(""))


def clean_key(value: Column | str) -> Column:
    """Return the trimmed key, or null if it is a placeholder."""
    return F.nullif(scope_key(value), F.lit(PLACEHOLDER))


def is_placeholder(value: Column | str) -> Column:
    """Return whether a key is null, blank or a single dash. The result is never null."""
    return F.coalesce(trim(value), F.lit("")).isin("", PLACEHOLDER)


def replace_misspellings(value: Column, corrections: Mapping[str, str]) -> Column:
    """Replace each known misspelling with its correction."""
    for misspelling, correction in corrections.items():
        value = F.replace(value, F.lit(misspelling), F.lit(correction))
    return value


def match_key(value: Column | str) -> Column:
    """Normalize a manually entered name for matching: lowercase it and remove whitespace."""
    return remove_whitespace(F.lower(as_text(value)))


def lines(text: Column | str) -> Column:
    """Split text on LF or CRLF, keeping blank lines."""
    return F.split(column(text), r"\r?\n")


def non_blank_values(values: Column) -> Column:
    """Return array elements as trimmed strings, dropping nulls and blanks and preserving order."""
    return F.filter(
        F.transform(values, lambda value: trim(value)), lambda value: value != ""
    )


def split_ids(text: Column | str) -> Column:
    """Split comma-separated IDs into an array, keeping duplicates."""
    return non_blank_values(F.split(as_text(text), ","))


def first_non_null(values: Column) -> Column:
    """Return the first non-null element of an array."""
    return F.get(F.array_compact(values), 0)


def single_element_or_null(values: Column | str) -> Column:
    """Return the element of a single-element array, or null for any other size."""
    values = column(values)
    return F.when(F.size(values) == 1, F.get(values, 0))


def single_distinct_id_or_null(ids: Column | str) -> Column:
    """Return an array's only distinct non-empty ID as an untrimmed string, otherwise null."""
    id_strings = column(ids).cast("array<string>")
    return single_element_or_null(
        F.array_distinct(F.filter(id_strings, lambda x: x != ""))
    )
