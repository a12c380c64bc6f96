"""One clean incident history from archive records and raw feed lines.

Lines are read with quotes here: an address in quotes may hold a comma without
shifting the fields after it. Codes damaged on the way are brought back to the
catalog's form where that form exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import decimal_number, event_time
from blotter.operators.broadcast import broadcast_bounded
from blotter.sources.feed import INCIDENT_FIELDS

# A comma and what follows it up to the next one outside quotes; a quote left open lasts to the end.
QUOTED_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
HISTORY_COLUMNS = ("event_time", "address", "district", "beat", "grid", "crimedescr", "code", "matched",
                   "latitude", "longitude")


def quoted_fields(line: str = "line") -> Column:
    """Fields of a comma-separated line, split outside double quotes, which are dropped."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(QUOTED_FIELD), F.lit(1))
    return F.transform(parts, lambda part: F.replace(part, F.lit('"')))


def feed_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line as the nine text fields, with ``source`` (file and line number) and ``reason`` if too short."""
    fields = lines.select(F.concat_ws(":", "file_name", "line_no").alias("source"), quoted_fields(line).alias("f"))
    return fields.select("source", *[F.get("f", i).alias(name) for i, name in enumerate(INCIDENT_FIELDS)],
                         F.when(F.size("f") < len(INCIDENT_FIELDS), "few_fields").alias("reason"))


def typed_records(records: DataFrame, codes: DataFrame) -> DataFrame:
    """``records`` with times, numbers and repaired codes; ``reason`` tells what cannot be used.

    Outer spaces go and empty fields become null. The code is the first of the
    given one, its upper case, and that after a zero which the catalog has;
    otherwise it stays as given, not ``matched``.
    """
    text = {name: F.nullif(F.trim(name), F.lit("")) for name in INCIDENT_FIELDS}
    known = broadcast_bounded(codes.select("code").distinct(), bound_by=codes.select("code"))
    rows = records.withColumns(text).withColumn("upper", F.upper("ucr_ncic_code"))
    forms = {"given": F.col("ucr_ncic_code"), "raised": F.col("upper"), "padded": F.concat(F.lit("0"), "upper")}
    for name, form in forms.items():
        rows = rows.withColumn("_form", form).join(known.select(F.col("code").alias(name)), F.col("_form") == F.col(name), "left")
    found = F.coalesce(*forms)
    number = {name: F.nullif(decimal_number(name), F.lit(0.0)) for name in ("latitude", "longitude")}
    return rows.select(
        "source", event_time("cdatetime").alias("event_time"), "address", "district", "beat", "grid", "crimedescr",
        F.coalesce(found, "ucr_ncic_code").alias("code"), found.isNotNull().alias("matched"),
        *[value.alias(name) for name, value in number.items()], "cdatetime", "reason"
    ).withColumn("reason", F.coalesce("reason", F.when(F.col("event_time").isNull(), "no_event_time")))


def merged_reports(records: DataFrame) -> DataFrame:
    """Usable records, equal ones merged, with ``n_reports``."""
    return records.where("reason is null").groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n_reports"))
