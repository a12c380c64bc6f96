"""Prefix groups, catalog matching and report text on a small golden fixture."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from blotter.operators import groups, matching, reports
from blotter.plans import archive, batch_reports
from blotter.sources import catalog, feed

# A made-up catalog and feed small enough to work out the reports by hand.
SMALL_CODES = [
    "1101\t0\tTheft\tShoplifting\tM",
    "1102\t0\tTheft\tBicycle\tM",
    "1103\t0\tTheft\tMail\tM",
    "1104\t0\tTheft\tVehicle\tF",
    "2201\t0\tBurglary\tHome\tF",
    "2201\t1\tTrespass\tHome\tM",
    "2202\t0\tBurglary\tShop\tF",
    "",
    "3301\t0\tFraud\tCard\tF",
    "3302\t0\tFraud, Wire\tOnline\tF",
    "0401\t0\tArson\tVehicle\tF\textra",
    "5501\t0\t\tUnknown\tM",
]

SMALL_INCIDENTS = [
    "1/1/06 0:00,1 A ST,1,1A,101,d1,1101,38.50,-121.40",
    "1/1/06 1:00,2 A ST,1,1A,101,d2,1102,38.51,-121.41",
    "1/2/06 2:00,3 B ST,1,1B,102,d3,2201,38.52,-121.42",
    "1/2/06 3:00,4 C ST,2,2A,201,d4,3302,38.53,-121.43",
    "1/3/06 4:00,5 C ST,2,2A,201,d5,0401,38.54,-121.44,extra",
    "1/3/06 5:00,6 D ST,3,3A,301,d6,401,38.55,-121.45",
    "1/4/06 6:00,7 D ST,3,3A,301,d7,9999,38.56,-121.46",
    "1/4/06 7:00,8 E ST,4,4A,401,d8,5501,38.57,-121.47",
    '1/5/06 8:00,"9 F ST, APT 2",5,5A,501,d9,1101,38.58,-121.48',
    "1/5/06 9:00,10 G ST,,6A,601,d10,1103,38.59,-121.49",
]

EXPECTED_LISTS = {"(,Theft)", "(1,Burglary,Theft,Theft,Trespass)", "(2,Arson,Fraud, Wire)", "(4,)"}
EXPECTED_COUNTS = {"[,Theft,1]", "[1,Burglary,1]", "[1,Theft,2]", "[1,Trespass,1]",
                   "[2,Arson,1]", "[2,Fraud, Wire,1]", "[4,,1]"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def tables(spark, folder):
    code_lines = spark.createDataFrame([(i + 1, x) for i, x in enumerate(SMALL_CODES)],
                                       "line_no bigint, line string")
    incident_lines = spark.createDataFrame(
        [("drop/2026-07-01/s1_20260701.csv", i + 1, x, dt.datetime(2026, 7, 2))
         for i, x in enumerate(SMALL_INCIDENTS)],
        "file_name string, line_no bigint, line string, landed_at timestamp")
    code_lines.write.parquet(f"{folder}/code_lines.parquet")
    incident_lines.write.parquet(f"{folder}/incident_lines.parquet")
    return code_lines, incident_lines


def test_prefix_sizes_and_extremes(spark, scratch):
    code_lines, _ = tables(spark, scratch)
    prefixed = groups.code_prefixes(code_lines)
    sizes = dict(groups.prefix_sizes(prefixed).collect())
    assert sizes == {"11": 4, "22": 3, "33": 2, "04": 1, "55": 1}
    extremes = {(r.side, r.rank): (r.prefix, r.n)
                for r in groups.prefix_extremes(groups.prefix_sizes(prefixed)).collect()}
    assert extremes == {("top", 1): ("11", 4), ("top", 2): ("22", 3), ("top", 3): ("33", 2),
                        ("bottom", 1): ("04", 1), ("bottom", 2): ("55", 1),
                        ("bottom", 3): ("33", 2)}
    assert sorted(r.prefix for r in groups.distinct_prefixes(prefixed).collect()) == \
        ["04", "11", "22", "33", "55"]
    members = dict(groups.prefix_members(prefixed).collect())
    assert members["22"] == ["2201", "2201", "2202"]


def test_short_codes_are_set_aside_and_empty_input_gives_no_groups(spark):
    lines = spark.createDataFrame([(1, "7\tx"), (2, "\tx"), (3, " "), (4, "1101")],
                                  "line_no bigint, line string")
    assert [r.line_no for r in groups.short_code_lines(lines).orderBy("line_no").collect()] == [1, 2, 3]
    assert groups.prefix_sizes(groups.code_prefixes(lines)).collect()[0].n == 1
    empty = lines.where("false")
    assert groups.prefix_extremes(groups.prefix_sizes(groups.code_prefixes(empty))).count() == 0


def test_ties_go_to_smaller_prefix(spark):
    sizes = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "prefix string, n bigint")
    assert [r.prefix for r in groups.top_groups(sizes, 2).orderBy("rank").collect()] == ["a", "b"]
    assert [r.prefix for r in groups.bottom_groups(sizes, 2).orderBy("rank").collect()] == ["c", "a"]
    sorted_rows = groups.sort_groups(sizes).where("direction = 'asc'").orderBy("position")
    assert [r.prefix for r in sorted_rows.collect()] == ["c", "a", "b"]


def test_join_fans_out_and_drops_unmatched(spark, scratch):
    code_lines, incident_lines = tables(spark, scratch)
    codes = catalog.load_codes(code_lines)
    incidents = feed.load_incidents(incident_lines)
    enriched = matching.enrich_incidents(incidents, codes)
    assert sorted(r.crimedescr for r in enriched.collect()) == \
        sorted(["d1", "d2", "d3", "d3", "d4", "d5", "d8", "d10"])
    unmatched = {r.ucr_ncic_code: r.zero_fix
                 for r in matching.unmatched_incidents(incidents, codes).collect()}
    assert unmatched == {"401": True, "9999": False, "d9": False}


def test_written_text_matches_golden_lines(spark, scratch):
    code_lines, incident_lines = tables(spark, scratch)
    codes = catalog.load_codes(code_lines)
    incidents = feed.load_incidents(incident_lines)
    counts = matching.match_counts(incidents, codes, ["district"])
    lists = archive.write_category_lists_to(spark, reports.category_lists(counts, ["district"]),
                                            f"{scratch}/lists")
    written = archive.write_category_counts_to(spark, counts, f"{scratch}/counts")
    assert {r.value for r in lists.collect()} == EXPECTED_LISTS
    assert {r.value for r in written.collect()} == EXPECTED_COUNTS


def test_null_district_is_written_as_null(spark, scratch):
    counts = spark.createDataFrame([(None, "A", 2)], "district string, category string, n bigint")
    lists = reports.category_lists(counts, ["district"])
    assert lists.select(reports.list_line()).first()[0] == "(null,A,A)"
    assert counts.select(reports.count_line()).first()[0] == "[null,A,2]"


def test_list_past_the_string_limit_stops_the_job(spark):
    counts = spark.createDataFrame([("1", "A", 1), ("2", "AB", 2**30)],
                                   "district string, category string, n bigint")
    lists = reports.category_lists(counts, ["district"])
    assert lists.where("district = '1'").first().categories == "A"
    with pytest.raises(Exception, match="category list too long"):
        lists.where("district = '2'").collect()


def test_rollup_tells_totals_from_null_districts(spark):
    counts = spark.createDataFrame([(None, "A", 2), ("1", "A", 1), ("1", "B", 3)],
                                   "district string, category string, n bigint")
    got = {(r.grouping, r.district, r.category): r.n
           for r in reports.rollup_counts(counts).collect()}
    assert got == {("district_category", None, "A"): 2, ("district_category", "1", "A"): 1,
                   ("district_category", "1", "B"): 3, ("district", None, None): 2,
                   ("district", "1", None): 4, ("all", None, None): 6}


def test_batch_reports_write_and_refuse_existing_root(spark, scratch):
    code_lines, incident_lines = tables(spark, scratch)
    root = f"{scratch}/batches"
    lists = batch_reports.batch_category_lists_to(spark, code_lines, incident_lines, root)
    total_items = sum(len(r.categories.split(",")) for r in lists.collect()
                      if "Fraud, Wire" not in r.categories and r.categories)
    assert total_items >= 1
    try:
        batch_reports.batch_category_lists_to(spark, code_lines, incident_lines, root)
        raise AssertionError("an existing output root must be refused")
    except FileExistsError:
        pass


def test_report_entry_items_equal_counts(spark, scratch):
    tables(spark, scratch)
    got = batch_reports.run_reports(spark, f"{scratch}/code_lines.parquet",
                                    f"{scratch}/incident_lines.parquet", f"{scratch}/reports")
    rows = got.collect()
    assert sum(r.n for r in rows) == 8
    assert all(r.n == r.items for r in rows)


def test_shuffle_join_path_equals_broadcast_path_with_a_hot_code(spark, scratch):
    code_lines, incident_lines = tables(spark, scratch)
    codes = catalog.load_codes(code_lines)
    # Made-up feed where one code holds a third of the rows.
    hot = spark.createDataFrame(
        [("drop/2026-07-01/s1_20260701.csv", i, f"1/1/06 0:00,x,{i % 6},1A,1,d,"
          f"{'2201' if i % 3 == 0 else '110' + str(i % 5)},1,1", dt.datetime(2026, 7, 2))
         for i in range(3000)],
        "file_name string, line_no bigint, line string, landed_at timestamp")
    incidents = feed.load_incidents(hot.unionByName(incident_lines))
    previous = {k: spark.conf.get(k) for k in (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for build in (
            lambda m: matching.match_counts(incidents, codes, ["district"], max_broadcast_rows=m),
            lambda m: matching.enrich_incidents(incidents, codes, max_broadcast_rows=m),
            lambda m: matching.unmatched_incidents(incidents, codes, max_broadcast_rows=m),
            lambda m: matching.lookup_categories(incidents, codes, max_broadcast_rows=m),
        ):
            shuffled, broadcast = build(0), build(1000)
            assert "BroadcastHashJoin" not in plan_text(shuffled)
            assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect()))
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_items_are_counted_in_the_text_of_the_list(spark):
    names = spark.createDataFrame([(1, c) for c in ("A", "A,B", "B", "C (x)", "")], "id int, category string")
    lists = spark.createDataFrame([(1, ",A,A,A,B,B,C (x),C (x)"), (2, "A")], "id int, categories string")
    found = {r.category: r.items for r in reports.listed_items(lists, names, ["id"]).collect()}
    assert found == {"": 1, "A": 2, "A,B": 1, "B": 1, "C (x)": 2}
    shorter = spark.createDataFrame([(1, ",A,A,A,B,B,C (x)")], lists.schema)
    assert {r.category: r.items for r in reports.listed_items(shorter, names, ["id"]).collect()}["C (x)"] == 1


def test_report_entry_writes_nothing_when_a_folder_exists(spark, scratch):
    import os

    tables(spark, scratch)
    root = f"{scratch}/reports"
    os.makedirs(f"{root}/counts")
    try:
        batch_reports.run_reports(spark, f"{scratch}/code_lines.parquet",
                                  f"{scratch}/incident_lines.parquet", root)
        raise AssertionError("an existing output folder must be refused")
    except FileExistsError:
        pass
    assert os.listdir(root) == ["counts"]


def test_repeat_addresses_counts_each_side_and_skips_blank(spark):
    # Made-up addresses: a hot one on both sides, one per side only, blanks and a null.
    old = spark.createDataFrame(
        [("1 A ST",)] * 5 + [("2 B ST",), (" ",), ("",), (None,), ("3 C ST",)],
        "address string")
    new = spark.createDataFrame(
        [("1 A ST",)] * 3 + [("3 C ST",), ("3 C ST",), ("4 D ST",), (" ",), (None,), ("1 a st",)],
        "address string")
    rows = {r.address: (r.archive_n, r.feed_n)
            for r in reports.repeat_addresses(old, new).collect()}
    assert rows == {"1 A ST": (5, 3), "3 C ST": (1, 2)}


def test_archive_feed_overlap_needs_all_three_fields(spark):
    # Made-up incidents: a repeated triple, near misses on each field and null fields.
    schema = "cdatetime string, address string, ucr_ncic_code string"
    old = spark.createDataFrame(
        [("1/1/06 0:00", "1 A ST", "1101")] * 3
        + [("1/1/06 0:01", "1 A ST", "1101"), ("1/1/06 0:00", "2 B ST", "1101"),
           ("1/1/06 0:00", "1 A ST", "1102"), (None, "3 C ST", "2201"),
           ("1/2/06 5:00", "3 C ST", "2201")], schema)
    new = spark.createDataFrame(
        [("1/1/06 0:00", "1 A ST", "1101"), ("1/1/06 0:00", "1 A ST", "1101"),
         ("1/1/06 0:02", "1 A ST", "1101"), ("1/1/06 0:00", "1 A ST", " 1101"),
         (None, "3 C ST", "2201"), ("1/2/06 5:00", "3 C ST", "2201")], schema)
    rows = {(r.cdatetime, r.address, r.ucr_ncic_code): (r.archive_n, r.feed_n)
            for r in reports.archive_feed_overlap(old, new).collect()}
    assert rows == {("1/1/06 0:00", "1 A ST", "1101"): (3, 2),
                    ("1/2/06 5:00", "3 C ST", "2201"): (1, 1)}
