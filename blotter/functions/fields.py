"""Splitting delimited lines the way the catalog and feed loaders need.

Lines are split on every delimiter with no quote handling, after all
trailing delimiters are removed (so ``a,b,,`` has two fields). Inner empty
fields stay empty strings. A line with nothing left has zero fields.

The field count is taken by counting delimiters, without building an array,
so a filter on it (which the optimizer pushes below the projection) stays
cheap; the line is split once, in the projection, for rows that pass. A
single-character delimiter that is not a regex metacharacter is handed to
``split`` as is, which takes Java's non-regex fast path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(delimiter: str) -> str:
    """A Java regular expression matching the delimiter literally."""
    if len(delimiter) == 1 and delimiter not in _REGEX_META:
        return delimiter
    return "\\Q" + delimiter + "\\E"


def strip_trailing(line: Column | str, delimiter: str) -> Column:
    """The line with every trailing delimiter removed."""
    if len(delimiter) == 1:
        # Trimming a given character walks the whole line, and few lines end in one.
        c = _col(line)
        return F.when(c.endswith(delimiter), F.rtrim(c, F.lit(delimiter))).otherwise(c)
    return F.regexp_replace(_col(line), "(?:\\Q" + delimiter + "\\E)+\\z", "")


def field_count(line: Column | str, delimiter: str) -> Column:
    """Number of fields as INT: delimiters left after stripping plus one, or 0."""
    stripped = strip_trailing(line, delimiter)
    delimiters = ((F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(delimiter))))
                  / len(delimiter.encode()))
    return F.when(stripped == "", F.lit(0)).otherwise(delimiters.cast("int") + 1)


def delimited_fields(line: Column | str, delimiter: str) -> Column:
    """ARRAY<STRING> of the fields of a line with at least one field.

    Use ``field_count`` to tell a line with nothing left (no fields) apart
    from a line with one empty field.
    """
    return F.split(strip_trailing(line, delimiter), _pattern(delimiter), -1)


def first_field(line: Column | str, delimiter: str) -> Column:
    """Text before the first delimiter; the whole line when there is none."""
    return F.substring_index(_col(line), delimiter, 1)


def code_prefix(code: Column | str, length: int = 2) -> Column:
    """First ``length`` characters of a code, or null when the code is shorter.

    Characters are Unicode code points; case, spaces and leading zeros stay.
    """
    c = _col(code)
    return F.when(F.length(c) >= length, F.substring(c, 1, length))


def fail_on(bad: Column, message: Column) -> Column:
    """A predicate that is true for good rows and stops the job on a bad one.

    Used in a ``where`` before the rows are narrowed, so the check runs even
    when the fields it guards are pruned away later.
    """
    return F.when(bad, F.raise_error(message)).otherwise(F.lit(True))
