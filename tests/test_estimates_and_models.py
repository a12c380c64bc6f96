"""Sketches and learned models, checked against brute force or held-out data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from blotter.operators import classify, sketches
from blotter.plans import archive, feed
from blotter.sources.catalog import load_codes
from blotter.sources.tables import read_table


def test_heavy_hitters_equal_brute_force_with_a_hot_key(spark):
    rng = random.Random(3)
    # Made-up codes: one hot code holding a third of the rows, a few heavy ones, a long tail.
    values = ["2299"] * 3000 + ["A"] * 150 + ["B"] * 89 + ["C"] * 91
    values += [f"t{rng.randrange(2000)}" for _ in range(5670)]
    df = spark.createDataFrame([(v,) for v in values], "code string")
    got = dict(sketches.heavy_hitters(df, "code", 0.01).collect())
    n = len(values)
    want = {v: values.count(v) for v in set(values) if values.count(v) >= 0.01 * n}
    assert got == want and "B" not in got and "C" in got


def test_distinct_estimates_within_tolerance(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    got = {r.district: (r.n_rows, r.n_codes)
           for r in feed.approx_distinct_codes_by_district(spark, tables).collect()}
    exact = feed.incidents(spark, tables).groupBy("district").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("ucr_ncic_code").alias("d"))
    for r in exact.collect():
        rows, estimate = got[r.district]
        assert rows == r.n
        assert abs(estimate - r.d) <= max(0.1 * r.d, 2 if r.d < 20 else 0)


def test_description_model_holds_out_well(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    labelled = classify.labelled_descriptions(read_table(spark, tables, "incident_archive"),
                                              load_codes(read_table(spark, tables, "code_lines")))
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = classify.fit_description_model(train)
    scored = classify.predict_categories(
        model, test.withColumn("file_name", F.lit("f")).withColumn("line_no", F.lit(1))
        .withColumn("landed_at", F.current_timestamp()).withColumn("_label", F.col("label")),
        keep=("_label",))
    accuracy = scored.agg(F.avg((F.col("_label") == F.col("category")).cast("double"))).first()[0]
    assert accuracy >= 0.85


def test_description_case_does_not_change_prediction(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    labelled = classify.labelled_descriptions(read_table(spark, tables, "incident_archive"),
                                              load_codes(read_table(spark, tables, "code_lines")))
    model = classify.fit_description_model(labelled)
    # Made-up descriptions in two letter cases.
    texts = spark.createDataFrame([("STALKING - SEC 596", 1), ("stalking - sec 596", 1),
                                   ("Receiving - Sec 1", 2), ("RECEIVING - SEC 1", 2)],
                                  "crimedescr string, pair int")
    got = classify.predict_categories(model, texts, keep=("pair",)).collect()
    by_pair = {}
    for r in got:
        by_pair.setdefault(r.pair, set()).add(r.category)
    assert all(len(v) == 1 for v in by_pair.values())
    assert all(c == c.strip().upper() for v in by_pair.values() for c in v)


def test_monthly_counts_split_archive_share(spark, data_dir):
    rows = archive.monthly_category_counts(spark, str(data_dir / "sf0.001")).collect()
    assert all(0 <= r.from_archive <= r.n for r in rows)
    assert any(r.month < "2026-07" for r in rows) and any(r.month >= "2026-07" for r in rows)
