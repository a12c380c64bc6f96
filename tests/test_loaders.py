"""Catalog and feed loaders on small hand-made lines, odd ones included."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.sources import catalog, feed
from blotter.sources.text import read_lines

LANDED = dt.datetime(2026, 7, 2, 3, 0)


def code_lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                                 "line_no bigint, line string")


def feed_lines(spark, lines, file_name="drop/2026-07-01/s001_20260701.csv", landed=LANDED):
    return spark.createDataFrame([(file_name, i + 1, line, landed) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string, landed_at timestamp")


# Made-up catalog and feed lines, odd ones included, for the loader tests.
CATALOG = [
    "code\tcode2\tcategory\tsubcategory\tlevel",
    "1101\t0\tTheft\tShoplifting\tM",
    "",
    " ",
    "2201\t0\tBurglary\tHome\tF",
    "2201\t1\tTrespass\tHome\tM",
    "0401\t0\tArson\tVehicle\tF\textra",
    "1103\t0\tTheft\tMail\t",
    "1104\t0\tTheft\tMail\t\tx",
    "1105\t0\tTheft",
    "\tx\ty\tz\tw",
    "3302\t0\tFRAUD, WIRE\tOnline\tF",
    "\t\t",
]


def test_load_codes_keeps_five_field_lines_exactly(spark):
    rows = {r.line_no: r for r in catalog.load_codes(code_lines(spark, CATALOG)).collect()}
    assert sorted(rows) == [1, 2, 5, 6, 7, 9, 11, 12]
    assert rows[1].code == "code"
    assert tuple(rows[7])[1:] == ("0401", "0", "Arson", "Vehicle", "F")
    assert rows[9].level == ""
    assert rows[11].code == ""
    assert rows[12].category == "FRAUD, WIRE"


def test_validate_code_lines_reasons_and_field_counts(spark):
    got = {r.line_no: (r.fields, r.reason)
           for r in catalog.validate_code_lines(code_lines(spark, CATALOG)).collect()}
    assert got == {4: (1, "few_fields"), 8: (4, "few_fields"), 10: (3, "few_fields"),
                   11: (5, "short_code"), 13: (0, "few_fields")}


def test_extract_codes_without_five_fields(spark):
    got = dict(catalog.extract_codes(code_lines(spark, ["1101", "\tx", " ", "77\ty", ""]))
               .select("line_no", "code").collect())
    assert got == {1: "1101", 2: "", 3: " ", 4: "77"}


INCIDENTS = [
    "cdatetime,address,district,beat,grid,crimedescr,ucr_ncic_code,latitude,longitude",
    "1/1/26 0:00,1 A ST,1,1A,101,d1,1101,38.50,-121.40",
    '1/5/26 8:00,"9 F ST, APT 2",5,5A,501,d9,1101,38.58,-121.48',
    "1/3/26 4:00,5 C ST,2,2A,201,d5,0401,38.54,-121.44,extra",
    "1/3/26 4:00,5 C ST,2,2A,201,d5,0401,38.54,-121.44,,",
    "",
    "1/4/26 6:00,7 D ST,3,3A,301,d7",
    "1/5/26 9:00,10 G ST,,6A,601,,1103,,",
    ",,,,,,,,",
]


def test_load_incidents_splits_without_quotes(spark):
    rows = {r.line_no: r for r in feed.load_incidents(feed_lines(spark, INCIDENTS)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].ucr_ncic_code == "ucr_ncic_code"
    assert rows[3].address == '"9 F ST' and rows[3].district == ' APT 2"' and rows[3].ucr_ncic_code == "d9"
    assert rows[4].longitude == "-121.44" and rows[5].longitude == "-121.44"
    assert rows[4].landed_at == LANDED


def test_validate_incident_lines_covers_the_rest(spark):
    got = {r.line_no: (r.fields, r.reason)
           for r in feed.validate_incident_lines(feed_lines(spark, INCIDENTS)).collect()}
    assert got == {6: (0, "empty"), 7: (6, "few_fields"), 8: (7, "few_fields"), 9: (0, "few_fields")}


def test_latest_deliveries_keeps_newest_and_dedupes(spark):
    first = feed_lines(spark, ["a", "b", "c,cut"], landed=LANDED)
    second = feed_lines(spark, ["a", "b", "c", "c"], landed=LANDED + dt.timedelta(days=2))
    other = feed_lines(spark, ["z"], file_name="drop/2026-07-02/s001_20260702.csv")
    got = feed.latest_deliveries(first.unionByName(second).unionByName(second).unionByName(other))
    rows = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line, r.landed_at.day) for r in got.collect())
    assert rows == [("s001_20260701.csv", 1, "a", 4), ("s001_20260701.csv", 2, "b", 4),
                    ("s001_20260701.csv", 3, "c", 4), ("s001_20260701.csv", 4, "c", 4),
                    ("s001_20260702.csv", 1, "z", 2)]


def test_typed_incidents_reads_times_and_numbers(spark):
    lines = [
        "7/1/26 4:51,a,3,3B,1,x,6776,38.5410721,-121.4185335",
        "2/30/26 1:00,a,3,3B,1,x,6776,0,,extra",
        "13/1/26 1:00,a,3,3B,1,x,6776,abc,1e5",
        "7/1/26 24:00,a,3,3B,1,x,6776,-1.,.5",
        " 7/1/26 4:51,a,3,3B,1,x,6776,+2,-0",
    ]
    rows = feed.typed_incidents(feed.load_incidents(feed_lines(spark, lines))).orderBy("line_no")
    got = [(r.event_time, r.latitude, r.longitude) for r in rows.collect()]
    assert got == [(dt.datetime(2026, 7, 1, 4, 51), 38.5410721, -121.4185335),
                   (None, 0.0, None),
                   (None, None, None),
                   (None, -1.0, 0.5),
                   (None, 2.0, -0.0)]


def test_read_lines_keeps_blank_lines_and_line_breaks(spark, scratch):
    path = f"{scratch}/lines.txt"
    with open(path, "wb") as out:
        out.write(b"a\tb\n\n \r\nlast\rend\n")
    got = sorted(r.value for r in read_lines(spark, path).collect())
    assert got == sorted(["a\tb", "", " ", "last", "end"])


def test_loaded_and_rejected_rows_cover_the_feed(spark):
    lines = feed_lines(spark, INCIDENTS)
    loaded = feed.load_incidents(lines).count()
    rejected = feed.validate_incident_lines(lines).count()
    assert loaded + rejected == lines.count()
    assert lines.where(F.length("line") == 0).count() == 1


def test_fail_mode_stops_on_a_malformed_line_even_when_fields_are_unused(spark):
    import pytest
    from pyspark.errors import PySparkException

    bad_catalog = code_lines(spark, ["1101\t0\tTheft\tMail\tM", "1105\t0\tTheft"])
    with pytest.raises(PySparkException, match="malformed catalog line 2"):
        catalog.load_codes(bad_catalog, on_malformed="fail").select("code").count()
    bad_feed = feed_lines(spark, [INCIDENTS[1], ""])
    with pytest.raises(PySparkException, match="malformed incident line"):
        feed.load_incidents(bad_feed, on_malformed="fail").select("district").collect()
    good = catalog.load_codes(bad_catalog.where("line_no = 1"), on_malformed="fail")
    assert good.count() == 1


# Random lines for the property tests: short fields from an alphabet with
# both delimiters, quotes, spaces and non-ASCII letters, so splits shift and
# trailing delimiters pile up.
FIELD_TEXT = st.text(alphabet=['a', '0', ' ', '"', ',', '\t', 'Ñ', ' ', '–'], max_size=3)


def _lines(delimiter: str):
    fields = st.lists(FIELD_TEXT, max_size=12)
    return st.lists(fields.map(delimiter.join), min_size=1, max_size=60)


def _split_like_the_loaders(line: str, delimiter: str) -> list[str]:
    """Plain-Python statement of the rule: drop trailing delimiters, then
    split on every delimiter; nothing left means no fields."""
    rest = line.rstrip(delimiter)
    return rest.split(delimiter) if rest else []


@settings(max_examples=8, deadline=None)
@given(_lines(","))
def test_feed_loader_equals_the_split_rule(spark, lines):
    df = feed_lines(spark, lines)
    loaded = {r.line_no: tuple(r)[3:] for r in feed.load_incidents(df).collect()}
    rejected = {r.line_no: (r.fields, r.reason)
                for r in feed.validate_incident_lines(df).collect()}
    want_loaded, want_rejected = {}, {}
    for no, line in enumerate(lines, start=1):
        fields = _split_like_the_loaders(line, ",")
        if len(fields) >= 9:
            want_loaded[no] = tuple(fields[:9])
        else:
            want_rejected[no] = (len(fields), "empty" if line == "" else "few_fields")
    assert loaded == want_loaded
    assert rejected == want_rejected


@settings(max_examples=8, deadline=None)
@given(_lines("\t"))
def test_catalog_loader_equals_the_split_rule(spark, lines):
    df = code_lines(spark, lines)
    loaded = {r.line_no: tuple(r)[1:] for r in catalog.load_codes(df).collect()}
    rejected = {r.line_no: (r.fields, r.reason)
                for r in catalog.validate_code_lines(df).collect()}
    codes = dict(catalog.extract_codes(df).select("line_no", "code").collect())
    want_loaded, want_rejected, want_codes = {}, {}, {}
    for no, line in enumerate(lines, start=1):
        if line == "":
            continue
        fields = _split_like_the_loaders(line, "\t")
        code = line.split("\t", 1)[0]
        want_codes[no] = code
        if len(fields) < 5:
            want_rejected[no] = (len(fields), "few_fields")
            continue
        want_loaded[no] = tuple(fields[:5])
        if len(code) < 2:
            want_rejected[no] = (len(fields), "short_code")
    assert loaded == want_loaded
    assert rejected == want_rejected
    assert codes == want_codes
