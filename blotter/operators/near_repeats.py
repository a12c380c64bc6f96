"""Incidents that soon follow another of their kind close by.

Points are put on the sphere and into cubes small enough that any two points in
one cube are near each other. So the event before in the same cube answers for
most incidents without a join. What is left is at most one incident per cube
and week, and only those look for partners in the cubes around, so the work
grows with the number of incidents even where a place is crowded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import new_folder

EARTH_METRES = 6_371_000.0
NEAR_METRES = 100.0
NEAR_HOURS = 168
XYZ = ("x", "y", "z")


def on_sphere(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """Coordinates in metres from the centre of the earth."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(EARTH_METRES * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_METRES * F.cos(lat) * F.sin(lon)).alias("y"),
            (EARTH_METRES * F.sin(lat)).alias("z")]


def near_repeat_rates(incidents: DataFrame, metres: float = NEAR_METRES, hours: int = NEAR_HOURS) -> DataFrame:
    """``(category, n, n_repeat, share)`` from ``(category, event_time, latitude, longitude)``.

    An incident is a near repeat if another of its category happened before it,
    by at most ``hours``, and at most ``metres`` away. Incidents at the same time
    are not before each other. Rows without a time or place, at coordinate 0 or
    beyond the globe are left out; repeated rows count each.
    """
    spark, folder = incidents.sparkSession, new_folder(incidents.sparkSession, "near-repeats")
    placed = incidents.where("event_time is not null and latitude != 0 and longitude != 0 "
                             "and abs(latitude) <= 90 and abs(longitude) <= 180")
    # Incidents at one time and place are one point, counted.
    points = (placed.select("category", F.unix_seconds("event_time").alias("time"), "latitude", "longitude")
              .groupBy("category", "time", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
              .select("category", "time", *on_sphere(), "n"))
    seconds, side = hours * 3600, 0.999 * metres / 3**0.5
    cube = [F.floor(F.col(c) / side) for c in XYZ]
    before = Window.partitionBy("category", *cube).orderBy("time").rangeBetween(-seconds, -1)
    points.withColumn("near", F.count(F.lit(1)).over(before) > 0).write.parquet(folder)
    points = spark.read.schema("category string, time long, x double, y double, z double, n long, near boolean").parquet(folder)

    # Wider cells and periods for the rest: each looks into all that its reach touches.
    cell, period = 3 * metres, 2 * seconds
    reach = {c: F.sequence(F.floor((F.col(c) - metres) / cell), F.floor((F.col(c) + metres) / cell)) for c in XYZ}
    reach["time"] = F.sequence(F.floor((F.col("time") - seconds) / period), F.floor(F.col("time") / period))
    alone = points.where("not near").drop("near")
    for name, cells in reach.items():
        alone = alone.withColumn(f"{name}_cell", F.explode(cells))
    others = points.select("category", *[F.col(c).alias(f"other_{c}") for c in (*XYZ, "time")],
                           *[F.floor(F.col(c) / cell).alias(f"{c}_cell") for c in XYZ],
                           F.floor(F.col("time") / period).alias("time_cell"))
    keys = ["category", *[f"{c}_cell" for c in (*XYZ, "time")]]
    a, b = alone.alias("a"), others.alias("b")
    chord = 2 * EARTH_METRES * F.sin(F.lit(metres / 2 / EARTH_METRES))
    apart = sum((F.col(c) - F.col(f"other_{c}")) ** 2 for c in XYZ)
    close = (apart <= chord * chord) & (F.col("other_time") < F.col("time")) & (F.col("other_time") >= F.col("time") - seconds)
    same = F.lit(True)
    for key in keys:
        same = same & (F.col(f"a.{key}") == F.col(f"b.{key}"))
    found = a.join(b, same & close, "left_semi").select("category", "time", *XYZ, "n").distinct()

    total = F.sum("n").alias("n")
    counted = points.groupBy("category").agg(total, F.sum(F.when(F.col("near"), F.col("n")).otherwise(0)).alias("inside"))
    around = found.groupBy("category").agg(F.sum("n").alias("around"))
    repeats = F.col("inside") + F.coalesce("around", F.lit(0))
    return counted.join(around, "category", "left").select(
        "category", "n", repeats.alias("n_repeat"), (repeats / F.col("n")).alias("share"))
