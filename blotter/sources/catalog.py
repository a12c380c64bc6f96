"""Loading the tab-separated offence-code catalog.

A catalog line holds ``code, code2, category, subcategory, level``. Lines of
length 0 are skipped (a line of spaces is not). Trailing tabs are removed and
the line is split on every tab; five or more fields make a well-formed line,
later fields are ignored, inner empty fields stay empty. Shorter lines are set
aside, not loaded. Values are kept exactly and a header line is data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.fields import delimited_fields, fail_on, field_count, first_field

CATALOG_FIELDS = ("code", "code2", "category", "subcategory", "level")
TAB = "\t"


def drop_empty_lines(code_lines: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line has at least one character, unchanged."""
    return code_lines.where(F.length(line) > 0)


def parse_code_lines(code_lines: DataFrame, line: str = "line") -> DataFrame:
    """Non-empty lines with their field count ``n_fields`` (INT)."""
    return drop_empty_lines(code_lines, line).withColumn("n_fields", field_count(line, TAB))


def _numbered(line_no: str | None) -> list[Column]:
    """The line number, where the source has one; text files have none."""
    return [F.col(line_no).alias("line_no")] if line_no else []


def _field(i: int) -> Column:
    # Split parts are never null; saying so keeps the optimizer from adding a
    # null check that would split the line a second time below the projection.
    return F.coalesce(F.get("fields", i), F.lit(""))


def _well_formed() -> Column:
    return F.col("n_fields") >= len(CATALOG_FIELDS)


def load_codes(code_lines: DataFrame, line: str = "line",
               line_no: str | None = "line_no", on_malformed: str = "set_aside") -> DataFrame:
    """The five-column catalog, one row per well-formed line, with line_no unless that is None.

    Lines are split only after the field-count filter, and fields are read
    with ``get``, so no predicate order can index past a short line. No
    column is null. With ``on_malformed="fail"`` a line with fewer than five
    fields stops the job instead of being set aside.
    """
    parsed = parse_code_lines(code_lines, line)
    if on_malformed == "fail":
        parsed = parsed.where(fail_on(~_well_formed(), F.concat(
            F.lit("malformed catalog line "), F.col(line_no or line).cast("string"))))
    elif on_malformed != "set_aside":
        raise ValueError("on_malformed must be 'set_aside' or 'fail'")
    kept = parsed.where(_well_formed())
    split = kept.select(*_numbered(line_no), delimited_fields(line, TAB).alias("fields"))
    return split.select(
        *_numbered(line_no and "line_no"),
        *[_field(i).alias(name) for i, name in enumerate(CATALOG_FIELDS)],
    )


def validate_code_lines(code_lines: DataFrame, line: str = "line",
                        line_no: str | None = "line_no") -> DataFrame:
    """Every non-empty line the loaders or the prefix job must reject.

    ``few_fields``: fewer than five fields after trailing tabs are removed.
    ``short_code``: enough fields, but the code before the first tab has fewer
    than two characters. Accepted lines are not reported.
    """
    parsed = parse_code_lines(code_lines, line)
    code = first_field(line, TAB)
    reason = (F.when(~_well_formed(), F.lit("few_fields"))
              .when(F.length(code) < 2, F.lit("short_code")))
    return (parsed.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*_numbered(line_no), F.col(line).alias("line"),
                    F.col("n_fields").alias("fields"), "reason"))


def extract_codes(code_lines: DataFrame, line: str = "line",
                  line_no: str = "line_no") -> DataFrame:
    """``(line_no, code)`` for every non-empty line: text before the first tab.

    The line need not have five fields; the whole line is the code when it has
    no tab, and a line starting with a tab gives an empty code.
    """
    return drop_empty_lines(code_lines, line).select(
        F.col(line_no).alias("line_no"), first_field(line, TAB).alias("code"))
