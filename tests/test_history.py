"""Jobs over archive and feed together, on rows made up for these tests and on the stored tables."""

from __future__ import annotations

import csv
import datetime as dt
import random
from collections import Counter
from math import asin, cos, pi, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from blotter.operators import history, near_repeats, trends
from blotter.plans import batch_reports, feed
from blotter.plans import history as jobs
from blotter.sources.sinks import path_exists

DAY = dt.date(2026, 7, 1)


@pytest.mark.parametrize("line, fields", [
    ('a,b', ["a", "b"]), ("", [""]), (",a,,", ["", "a", "", ""]), ('"12 OAK ST, APT 3",x', ["12 OAK ST, APT 3", "x"]),
    ('a"b,c"d,e', ["ab,cd", "e"]), ('x,"open, to the end', ["x", "open, to the end"]), ('"",""', ["", ""])])
def test_quoted_fields(spark, line, fields):
    rows = spark.createDataFrame([(line,)], "line string")
    assert rows.select(history.quoted_fields().alias("f")).first().f == fields


def test_long_quoted_lines_do_not_exhaust_the_stack(spark):
    line = ",".join(['"a, b" and more'] * 3000)
    found = spark.createDataFrame([(line,)], "line string").select(F.size(history.quoted_fields()).alias("n"))
    assert found.first().n == 3000


def test_typed_records_repair_codes_and_give_reasons(spark):
    codes = spark.createDataFrame([("0401A",), ("2299",)], "code string")
    def record(time, code, latitude="38.5"):
        return ("s", time, " 1 A ST ", "", "1A", "5", "x", code, latitude, "0", None)
    rows = [record("7/1/26 1:05", "401a"), record("7/1/26 1:05", " 2299 "), record("7/1/26 1:05", "zz"),
            record("7/1/26 1:05", None, "?"), record("soon", "2299")]
    schema = ", ".join(f"{c} string" for c in ("source", *feed.feed_source.INCIDENT_FIELDS, "reason"))
    typed = history.typed_records(spark.createDataFrame([*rows, rows[0]], schema), codes)
    assert Counter((r.code, r.matched, r.latitude, r.longitude, r.reason) for r in typed.collect()) == Counter({
        ("0401A", True, 38.5, None, None): 2, ("2299", True, 38.5, None, None): 1, ("zz", False, 38.5, None, None): 1,
        (None, False, None, None, None): 1, ("2299", True, 38.5, None, "no_event_time"): 1})
    merged = {r.code: r for r in history.merged_reports(typed).collect()}
    assert {c: r.n_reports for c, r in merged.items()} == {"0401A": 2, "2299": 1, "zz": 1, None: 1}
    assert (merged["zz"].address, merged["zz"].district) == ("1 A ST", None)


def test_history_accounts_for_every_record(spark, data_dir, scratch):
    tables = str(data_dir / "sf0.001")
    reports = jobs.clean_history_to(spark, tables, scratch + "/h").agg(F.sum("n_reports")).first()[0]
    quarantined = spark.read.parquet(scratch + "/h/quarantine")
    lines = [r.line for r in feed.latest_deliveries(spark, tables).collect()]
    archived = spark.read.parquet(f"{tables}/incident_archive.parquet").count()
    assert reports + quarantined.count() == len(lines) + archived
    # Python's reader splits the same way as long as quotes stand around a whole field.
    short = sum(len(next(csv.reader([line]), [""])) < 9 for line in lines)
    assert quarantined.where("reason = 'few_fields'").count() == short


def _distance(a, b):
    (la, lo), (lb, lp) = [(radians(p[2]), radians(p[3])) for p in (a, b)]
    return 2 * 6_371_000 * asin(min(1, sqrt(sin((la - lb) / 2) ** 2 + cos(la) * cos(lb) * sin((lo - lp) / 2) ** 2)))


@pytest.mark.parametrize("latitude, longitude", [(38.5, -121.4), (89.9995, 10.0), (-0.0001, 180.0)])
def test_near_repeats_equal_all_pairs(spark, latitude, longitude):
    pick, start = random.Random(2), dt.datetime(2026, 1, 1)
    step = 180 / pi / 6_371_000  # degrees in a metre
    rows = []
    for _ in range(500):
        lon = longitude + pick.uniform(-600, 600) * step / max(cos(radians(latitude)), 1e-5)
        rows.append((pick.choice("ab"), start + dt.timedelta(hours=pick.randrange(2000)),
                     min(latitude + pick.uniform(-600, 600) * step, 90.0), (lon + 180) % 360 - 180))
    rows += rows[:20]
    odd = [("a", None, 1.0, 1.0), ("a", start, None, 1.0), ("a", start, 0.0, 1.0), ("a", start, 91.0, 1.0)]
    got = near_repeats.near_repeat_rates(spark.createDataFrame(
        rows + odd, "category string, event_time timestamp, latitude double, longitude double"))
    week = dt.timedelta(hours=168)
    near = Counter(a[0] for a in rows if any(
        b[0] == a[0] and dt.timedelta(0) < a[1] - b[1] <= week and _distance(a, b) <= 100 for b in rows))
    total = Counter(r[0] for r in rows)
    assert {(r.category, r.n, r.n_repeat) for r in got.collect()} == {(c, n, near[c]) for c, n in total.items()}
    assert 0 < near["a"] < total["a"]


def test_equality_is_no_spike(spark):
    def counts(values):
        rows = [(DAY + dt.timedelta(days=i), "1", "x", n) for i, n in enumerate(values) if n]
        return spark.createDataFrame(rows, "feed_day date, district string, category string, n long")
    # 14 days of 1 and 14 of 3: mean 2, deviation 1, so 5 is equal to the limit.
    for last, want in ((5, []), (6, [(6, 2.0)])):
        found = trends.spikes(counts([1, 3] * 14 + [last]), DAY).collect()
        assert [(r.n, r.mean_before) for r in found] == want
    assert [(r.n, r.mean_before) for r in trends.spikes(counts([0] * 28 + [1]), DAY).collect()] == [(1, 0.0)]
    assert trends.spikes(counts([0] * 27 + [9]), DAY).count() == 0


def test_forecast_beats_last_week_and_ignores_the_days_it_forecasts(spark, data_dir):
    found = jobs.district_forecast(spark, str(data_dir / "sf0.01")).collect()
    tables = str(data_dir / "sf0.01")
    counts = Counter((r.feed_day, r.district.strip()) for r in feed.newest_incidents(spark, tables, ["district"]).select(
        jobs.feed_day("file_name").alias("feed_day"), "district").collect())
    assert len(found) == 42 and all(r.n == counts[r.feed_day, r.district] for r in found)
    week_ago = sum(abs(counts[r.feed_day - dt.timedelta(days=7), r.district] - r.n) for r in found)
    assert sum(abs(r.forecast - r.n) for r in found) < week_ago
    rows = [(d, g, n) for (d, g), n in counts.items() if g in jobs.DISTRICTS]
    last, schema = max(d for d, _, _ in rows), "feed_day date, district string, n long"
    changed = [(d, g, n if d <= last - dt.timedelta(days=7) else 9 * n + 1) for d, g, n in rows]
    again = trends.forecast(spark.createDataFrame(changed, schema), last, jobs.DISTRICTS).collect()
    assert {(r.feed_day, r.district): r.forecast for r in again} == pytest.approx(
        {(r.feed_day, r.district): r.forecast for r in found})


def test_reports_from_text_do_not_depend_on_files(spark, scratch):
    # Made-up catalog and incident lines, some of them malformed.
    codes = ["code\tcode2\tcategory\tsub\tlevel", "1101\t0\tTheft\tShop\tM", "", "short\tline", "2201\t0\tFRAUD, WIRE\tHome\tF"]
    lines = [f"7/{i % 28 + 1}/26 1:00,{i} A ST,{i % 3},1A,1,x,{'1101' if i % 2 else '2201'},1,2" for i in range(60)] + ["", "a,b"]
    spark.createDataFrame([(c,) for c in codes], "v string").coalesce(1).write.text(f"{scratch}/codes")
    incidents = spark.createDataFrame([(x,) for x in lines], "v string")
    written = []
    for files in (1, 7):
        incidents.repartition(files).write.text(f"{scratch}/feed-{files}")
        out = f"{scratch}/out-{files}"
        written.append(Counter(map(tuple, batch_reports.run_text_reports(
            spark, f"{scratch}/codes", f"{scratch}/feed-{files}", out).collect())))
        rejected = spark.read.parquet(f"{out}/rejected_incidents").collect()
        assert sorted((r.line, r.reason) for r in rejected) == [("", "empty"), ("a,b", "few_fields")]
        assert [r.line for r in spark.read.parquet(f"{out}/rejected_codes").collect()] == ["short\tline"]
    assert written[0] == written[1] and sum(written[0].values()) > 10
    spark.range(1).write.parquet(f"{scratch}/taken/counts")
    with pytest.raises(FileExistsError):
        batch_reports.run_text_reports(spark, f"{scratch}/codes", f"{scratch}/feed-1", f"{scratch}/taken")
    assert not path_exists(spark, f"{scratch}/taken/sifted")


def test_reused_lookup_gives_the_batch_counts(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    assert Counter(map(tuple, batch_reports.reuse_lookup(spark, tables).collect())) == Counter(
        map(tuple, batch_reports.batch_category_counts(spark, tables).collect()))
