"""Loading the comma-separated incident feed.

Each feed row is one physical line of a delivered file, carrying
``file_name``, ``line_no`` and ``landed_at``. A line loads when, after every
trailing comma is removed and it is split on each comma (double quotes have no
meaning, so a quoted comma shifts later fields), it has nine or more fields.
Empty and shorter lines are set aside. Values are kept exactly; a header line
is data; duplicate rows stay duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.fields import delimited_fields, fail_on, field_count
from blotter.functions.times import decimal_number, event_time
from blotter.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, broadcast_bounded
from blotter.session import shared_root

INCIDENT_FIELDS = (
    "cdatetime", "address", "district", "beat", "grid",
    "crimedescr", "ucr_ncic_code", "latitude", "longitude",
)
DELIVERY_KEYS = ("file_name", "line_no", "landed_at")
COMMA = ","


def parse_incident_lines(incident_lines: DataFrame, line: str = "line") -> DataFrame:
    """All rows with their field count ``n_fields`` (INT) added."""
    return incident_lines.withColumn("n_fields", field_count(line, COMMA))


def incident_code(line: str = "line") -> Column:
    """The code field (the seventh) of a line with enough fields."""
    return F.get(delimited_fields(line, COMMA), INCIDENT_FIELDS.index("ucr_ncic_code"))


def load_incidents(incident_lines: DataFrame, line: str = "line",
                   keep: tuple[str, ...] = DELIVERY_KEYS,
                   on_malformed: str = "set_aside") -> DataFrame:
    """The nine-column incident table, one row per well-formed input row.

    ``keep`` names input columns carried in front of the fields. Lines are
    split once, after the field-count filter. With ``on_malformed="fail"`` an
    empty or short line stops the job instead of being set aside.
    """
    parsed = parse_incident_lines(incident_lines, line)
    well_formed = F.col("n_fields") >= len(INCIDENT_FIELDS)
    if on_malformed == "fail":
        parsed = parsed.where(fail_on(~well_formed, F.concat(
            F.lit("malformed incident line: "), F.col(line))))
    elif on_malformed != "set_aside":
        raise ValueError("on_malformed must be 'set_aside' or 'fail'")
    kept = parsed.where(well_formed)
    split = kept.select(*keep, delimited_fields(line, COMMA).alias("fields"))
    return split.select(
        *keep,
        *[_field(i).alias(name) for i, name in enumerate(INCIDENT_FIELDS)],
    )


def _field(i: int) -> Column:
    # Split parts are never null; saying so keeps the optimizer from adding a
    # null check that would split the line a second time below the projection.
    return F.coalesce(F.get("fields", i), F.lit(""))


def rejection_reason(line: str = "line") -> Column:
    """Why a parsed row cannot be loaded; null if it can."""
    return (F.when(F.length(line) == 0, F.lit("empty"))
            .when(F.col("n_fields") < len(INCIDENT_FIELDS), F.lit("few_fields")))


def validate_incident_lines(incident_lines: DataFrame, line: str = "line") -> DataFrame:
    """Every row that cannot be loaded, with ``fields`` and ``reason``.

    ``empty`` for a zero-length line, ``few_fields`` for fewer than nine
    fields. Together with ``load_incidents`` this covers every input row.
    """
    parsed = parse_incident_lines(incident_lines, line)
    return (parsed.withColumn("reason", rejection_reason(line))
            .where(F.col("reason").isNotNull())
            .select(*DELIVERY_KEYS, F.col(line).alias("line"),
                    F.col("n_fields").alias("fields"), "reason"))


def newest_delivery_rows(incident_lines: DataFrame,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of each file's newest delivery, copies still included.

    The newest ``landed_at`` per file comes from a partial-then-final
    aggregate, one row per file, so a huge file never lands in one task. The
    aggregate is checkpointed to the shared folder so that the size check
    and the join read it instead of scanning the feed twice; it is broadcast
    into a semi join when the file count is within the bound.
    """
    shared_root(incident_lines.sparkSession)
    newest = (incident_lines.groupBy("file_name")
              .agg(F.max("landed_at").alias("landed_at"))).checkpoint(eager=True)
    newest = broadcast_bounded(newest, max_broadcast_rows)
    return incident_lines.join(newest, ["file_name", "landed_at"], "left_semi")


def once_per_line(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``(file_name, line_no, *columns)`` with one row per file and line number.

    Within one delivery, rows with the same line number are copies, so a
    hash-aggregated distinct over just the needed columns keeps one per line;
    parsing first means only those narrow columns are shuffled.
    """
    return rows.select("file_name", "line_no", *columns).distinct()


def latest_deliveries(incident_lines: DataFrame,
                      max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of each file's newest delivery, one per ``(file_name, line_no)``,
    all four columns unchanged."""
    rows = newest_delivery_rows(incident_lines, max_broadcast_rows)
    return once_per_line(rows, ["line", "landed_at"])


def typed_incidents(incidents: DataFrame) -> DataFrame:
    """Loaded incidents with a real ``event_time`` and DOUBLE coordinates.

    Unreadable times and numbers become null; ``0`` reads as 0.0.
    """
    return incidents.select(
        "file_name", "line_no", "landed_at",
        event_time("cdatetime").alias("event_time"),
        "district", "ucr_ncic_code",
        decimal_number("latitude").alias("latitude"),
        decimal_number("longitude").alias("longitude"),
    )
