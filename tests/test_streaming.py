"""Streaming jobs on small landing folders built by the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from blotter.operators import matching
from blotter.sources.catalog import load_codes
from blotter.streaming import deliveries, ingest, revisions, windowed
from blotter.streaming.source import FEED_SCHEMA

# Made-up catalog lines and feed files for the streaming tests.
CATALOG = ["1101\t0\tTheft\tShoplifting\tM", "2201\t0\tBurglary\tHome\tF",
           "2201\t1\tTrespass\tHome\tM"]
FILE_A = "drop/2026-07-01/s1_20260701.csv"
FILE_B = "drop/2026-07-02/s1_20260702.csv"
DAY = dt.datetime(2026, 7, 2, 3, 0)


def codes(spark):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(CATALOG)],
                                 "line_no bigint, line string")


def land(spark, landing, order, file_name, landed_at, lines):
    """Write one delivery as one file whose modification time follows ``order``."""
    folder = f"{landing}/delivery={order}"
    rows = [(file_name, i + 1, x, landed_at) for i, x in enumerate(lines)]
    (spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp")
     .coalesce(1).write.parquet(folder))
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (1_700_000_000 + order, 1_700_000_000 + order))


def incident(day, code, district="1"):
    return f"{day} 1:00,1 A ST,{district},1A,1,x,{code},38.5,-121.4"


def test_delivery_counts_are_independent_and_survive_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    cut = [incident("7/1/26", "1101"), "7/1/26 2:00,2 B ST,1"]
    full = [incident("7/1/26", "1101"), incident("7/1/26", "2201")]
    land(spark, landing, 0, FILE_A, DAY, cut)
    first = deliveries.run_delivery_counts(spark, codes(spark), landing, out).collect()
    assert {(r.landed_at, r.category, r.n) for r in first} == {(DAY, "Theft", 1)}
    land(spark, landing, 1, FILE_A, DAY + dt.timedelta(days=2), full)
    second = deliveries.run_delivery_counts(spark, codes(spark), landing, out).collect()
    assert sorted((r.landed_at.day, r.category, r.n) for r in second) == [
        (2, "Theft", 1), (4, "Burglary", 1), (4, "Theft", 1), (4, "Trespass", 1)]
    again = deliveries.run_delivery_counts(spark, codes(spark), landing, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, second))


def test_delivery_lists_and_running_totals_agree(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, 0, FILE_A, DAY, [incident("7/1/26", "2201"), incident("7/1/26", "1101")])
    land(spark, landing, 1, FILE_B, DAY + dt.timedelta(days=1),
         [incident("7/2/26", "2201", "2"), incident("7/2/26", "9999", "2")])
    lists = deliveries.run_delivery_lists(spark, codes(spark), landing, f"{scratch}/lists")
    assert {(r.file_name, r.district, r.categories) for r in lists.collect()} == {
        (FILE_A, "1", "Burglary,Theft,Trespass"), (FILE_B, "2", "Burglary,Trespass")}
    totals = deliveries.run_running_totals(spark, codes(spark), landing, f"{scratch}/totals")
    assert {(r.district, r.category, r.n) for r in totals.collect()} == {
        ("1", "Burglary", 1), ("1", "Theft", 1), ("1", "Trespass", 1),
        ("2", "Burglary", 1), ("2", "Trespass", 1)}


def test_windowed_counts_drop_rows_behind_the_watermark(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, FILE_A, DAY, [incident("7/10/26", "1101")])
    land(spark, landing, 1, FILE_B, DAY, [incident("7/20/26", "1101")])
    first = windowed.run_windowed_counts(spark, landing, out).collect()
    assert sorted((r.window_start.day, r.n) for r in first) == [(10, 1), (20, 1)]
    # The watermark is now 7/17 00:00: the 7/16 window ends at it and is late;
    # the 7/17 window ends after it and is kept. Restarting keeps that watermark.
    land(spark, landing, 2, "drop/2026-07-03/s1_20260703.csv", DAY,
         [incident("7/16/26", "1101"), incident("7/17/26", "1101"), incident("bad", "1101")])
    second = windowed.run_windowed_counts(spark, landing, out).collect()
    assert sorted((r.window_start.day, r.window_end.day, r.n) for r in second) == [
        (10, 11, 1), (17, 18, 1), (20, 21, 1)]


def test_ingest_keeps_newest_delivery_whatever_the_order(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    newer = [incident("7/1/26", "1101"), incident("7/1/26", "2201"), ""]
    older = [incident("7/1/26", "1101"), "7/1/26 2:00,cut"]
    land(spark, landing, 0, FILE_A, DAY + dt.timedelta(days=3), newer)
    land(spark, landing, 1, FILE_A, DAY, older)
    land(spark, landing, 2, FILE_B, DAY, [incident("7/2/26", "1101")])
    table = ingest.run_ingest(spark, landing, out).collect()
    assert sorted((r.file_name, r.line_no, r.landed_at) for r in table) == [
        (FILE_A, 1, DAY + dt.timedelta(days=3)), (FILE_A, 2, DAY + dt.timedelta(days=3)),
        (FILE_B, 1, DAY)]
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in quarantine] == [(FILE_A, 3, "empty")]
    rerun = ingest.run_ingest(spark, landing, out).collect()
    assert sorted(map(tuple, rerun)) == sorted(map(tuple, table))


def test_replayed_delivery_batch_rewrites_only_its_own_folders(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, FILE_A, DAY, [incident("7/1/26", "1101")])
    land(spark, landing, 1, FILE_B, DAY, [incident("7/2/26", "2201")])
    first = sorted(map(tuple, deliveries.run_delivery_counts(
        spark, codes(spark), landing, out).collect()))
    folders_before = sorted(os.listdir(f"{out}/reports"))
    # Drop the record of the last finished micro-batch, as a crash between
    # writing its output and committing it would, so the restart replays it.
    commits = sorted((n for n in os.listdir(f"{out}/checkpoint/commits") if n.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(f"{out}/checkpoint/commits/{name}"):
            os.remove(f"{out}/checkpoint/commits/{name}")
    replayed = sorted(map(tuple, deliveries.run_delivery_counts(
        spark, codes(spark), landing, out).collect()))
    assert replayed == first
    assert sorted(os.listdir(f"{out}/reports")) == folders_before


def test_ingest_replacement_without_loadable_lines_hides_older_rows(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, FILE_A, DAY, [incident("7/1/26", "1101")])
    first = ingest.run_ingest(spark, landing, out).collect()
    assert [(r.file_name, r.landed_at) for r in first] == [(FILE_A, DAY)]
    land(spark, landing, 1, FILE_A, DAY + dt.timedelta(days=1), ["", "7/1/26 2:00,cut"])
    assert ingest.run_ingest(spark, landing, out).count() == 0
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["empty", "few_fields"]


def land_in_parts(spark, landing, file_name, landed_at, lines):
    """Write one delivery as one file for each line."""
    rows = [(file_name, i + 1, x, landed_at) for i, x in enumerate(lines)]
    (spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp")
     .repartitionByRange(len(rows), "line_no").write.parquet(landing))


def test_delivery_in_several_files_loses_nothing(spark, scratch):
    landing, lines = f"{scratch}/landing", [incident("7/1/26", c) for c in ("1101", "2201", "1101")]
    land_in_parts(spark, landing, FILE_A, DAY, [*lines, "7/1/26 2:00,cut"])
    out = f"{scratch}/counts"
    deliveries.stream_delivery_counts(spark, codes(spark), landing, out, max_files_per_trigger=1)
    counts = deliveries.run_delivery_counts(spark, codes(spark), landing, out).collect()
    assert sorted((r.category, r.n) for r in counts) == [("Burglary", 1), ("Theft", 2), ("Trespass", 1)]
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["few_fields"]
    out = f"{scratch}/table"
    ingest.stream_ingest(spark, landing, out, max_files_per_trigger=1)
    assert sorted(r.line_no for r in ingest.read_incident_table(spark, out).collect()) == [1, 2, 3]
    assert [r.line_no for r in ingest.read_quarantine(spark, out).collect()] == [4]


def test_clean_delivery_clears_the_quarantine_of_a_cut_one(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, FILE_A, DAY, ["7/1/26 2:00,cut"])
    ingest.run_ingest(spark, landing, out)
    assert ingest.read_quarantine(spark, out).count() == 1
    land(spark, landing, 1, FILE_A, DAY + dt.timedelta(days=1), [incident("7/1/26", "1101")])
    assert ingest.run_ingest(spark, landing, out).count() == 1
    assert ingest.read_quarantine(spark, out).count() == 0


def test_landing_without_a_match_gives_no_rows(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, 0, FILE_A, DAY, [incident("7/1/26", "9999")])
    assert deliveries.run_delivery_counts(spark, codes(spark), landing, f"{scratch}/c").count() == 0
    assert deliveries.run_delivery_lists(spark, codes(spark), landing, f"{scratch}/l").count() == 0


def test_revisions_take_back_replaced_deliveries_across_restarts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    later = DAY + dt.timedelta(days=2)

    def run():
        log = revisions.run_revisions(spark, codes(spark), landing, out, max_files_per_trigger=1)
        return sorted((r.landed_at, r.file_name, r.category, r.n_before, r.n_after) for r in log.collect())

    theft = incident("7/1/26", "1101")
    land(spark, landing, 0, FILE_A, DAY, [theft, theft, "cut short"])
    land(spark, landing, 1, FILE_A.replace("s1", "s2"), DAY, [theft])
    first = run()
    assert first == [(DAY, FILE_A, "Theft", 0, 2), (DAY, FILE_A.replace("s1", "s2"), "Theft", 2, 3)]
    land(spark, landing, 2, FILE_A, later, [theft, incident("7/1/26", "2201")])
    land(spark, landing, 3, FILE_A, later - dt.timedelta(days=1), [theft] * 9)  # older than what stands
    land(spark, landing, 4, FILE_A.replace("s1", "s2"), later, [theft])  # the same again
    land(spark, landing, 5, FILE_B, later, ["nothing to load"])
    second = first + [(later, FILE_A, "Burglary", 0, 1), (later, FILE_A, "Theft", 3, 2), (later, FILE_A, "Trespass", 0, 1)]
    assert run() == second and run() == second
    report = {(r.feed_day.day, r.category): r.n for r in revisions.read_report(spark, out).collect()}
    assert report == {(1, "Burglary"): 1, (1, "Theft"): 2, (1, "Trespass"): 1}
    land(spark, landing, 6, FILE_A, later + dt.timedelta(days=1), ["nothing to load"])
    assert run()[len(second):] == [(later + dt.timedelta(days=1), FILE_A, c, n, m)
                                   for c, n, m in (("Burglary", 1, 0), ("Theft", 2, 1), ("Trespass", 1, 0))]


def test_one_micro_batch_applies_deliveries_in_landing_order(spark, scratch):
    landing, later = f"{scratch}/landing", DAY + dt.timedelta(days=1)
    theft = incident("7/1/26", "1101")
    land(spark, landing, 0, FILE_A, later, [theft] * 3)
    land(spark, landing, 1, FILE_A, DAY, [theft])
    log = revisions.run_revisions(spark, codes(spark), landing, f"{scratch}/out").orderBy("landed_at").collect()
    assert [(r.landed_at, r.n_before, r.n_after) for r in log] == [(DAY, 0, 1), (later, 1, 3)]


def test_shares_of_deliveries_shuffle_each_line_once(spark):
    theft, both = incident("7/1/26", "1101"), incident("7/1/26", "2201")
    rows = spark.createDataFrame([(FILE_A, 1, theft, DAY), (FILE_A, 1, theft, DAY), (FILE_A, 2, theft, DAY),
                                  (FILE_A, 3, both, DAY), (FILE_B, 1, "nothing to load", DAY)], FEED_SCHEMA)
    lookup = matching.category_lookup(load_codes(codes(spark)))
    shares = revisions.delivery_shares(rows, F.broadcast(lookup))
    assert sorted((r.file_name, r.category or "", r.n) for r in shares.collect()) == [
        (FILE_A, "Burglary", 1), (FILE_A, "Theft", 2), (FILE_A, "Trespass", 1), (FILE_B, "", 0)]
    plan = shares._jdf.queryExecution().executedPlan().toString()
    shuffles = [x for x in plan.split("== Initial Plan ==")[0].splitlines() if "Exchange hashpartitioning(" in x]
    assert len([x for x in shuffles if "_code#" in x]) == 1


def finished_batches(out):
    return len([n for n in os.listdir(f"{out}/checkpoint/commits") if n.isdigit()])


def test_one_micro_batch_publishes_totals_after_each_delivery(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, FILE_A, DAY, [incident("7/1/26", "1101")])
    land(spark, landing, 1, FILE_B, DAY, [incident("7/2/26", "9999")])
    land(spark, landing, 2, FILE_A, DAY + dt.timedelta(days=1), [incident("7/1/26", "1101"), incident("7/1/26", "2201")])
    deliveries.run_running_totals(spark, codes(spark), landing, out)
    assert finished_batches(out) == 1
    land(spark, landing, 3, FILE_B, DAY + dt.timedelta(days=2), [incident("7/1/26", "1101")])
    newest = deliveries.run_running_totals(spark, codes(spark), landing, out)
    assert finished_batches(out) == 2
    others = {"Burglary": 1, "Trespass": 1}
    assert {r.category: r.n for r in newest.collect()} == {"Theft": 3} | others
    published = {}
    for r in spark.read.parquet(f"{out}/totals").where("file_name is not null").collect():
        published.setdefault((r.landed_at.day, r.file_name), {})[r.category] = r.n
    assert published == {(2, FILE_A): {"Theft": 1}, (2, FILE_B): {"Theft": 1},
                         (3, FILE_A): {"Theft": 2} | others, (4, FILE_B): {"Theft": 3} | others}


def test_windows_are_the_same_however_many_deliveries_share_a_micro_batch(spark, scratch):
    landing = f"{scratch}/landing"
    days = ["7/10/26", "7/20/26", "7/16/26", "7/17/26", "7/25/26", "7/20/26"]
    for order, day in enumerate(days):
        land(spark, landing, order, FILE_A, DAY + dt.timedelta(days=order), [incident(day, "1101")])
    # 7/16 and the second 7/20 are behind the watermark of their own delivery.
    for files, batches in ((1, 6), (4, 2), (64, 1)):
        out = f"{scratch}/out-{files}"
        windows = windowed.run_windowed_counts(spark, landing, out, max_files_per_trigger=files).collect()
        assert sorted((r.window_start.day, r.n) for r in windows) == [(10, 1), (17, 1), (20, 1), (25, 1)]
        assert finished_batches(out) == batches
        emitted = spark.read.parquet(f"{out}/windows").where("emitted").collect()
        assert sorted(r.window_start.day for r in emitted) == [10, 17, 20]


def test_report_of_a_delivery_is_one_file(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, FILE_A, DAY, [incident("7/1/26", "2201", str(d)) for d in range(20)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert deliveries.run_delivery_counts(spark, codes(spark), landing, out).count() == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([n for _, _, names in os.walk(f"{out}/reports") for n in names if n.endswith(".txt")]) == 1
