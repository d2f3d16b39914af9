"""Geometry expressions against closed-form answers and a plain brute-force test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sightline.functions import geo


def test_utm_inverse_matches_known_point(spark):
    df = spark.createDataFrame([(502688.0, 7643678.0)], "x double, y double")
    lon, lat = geo.utm33_to_lonlat(F.col("x"), F.col("y"))
    r = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert r["lat"] == pytest.approx(68.904168, abs=1e-6)
    assert r["lon"] == pytest.approx(15.066918, abs=1e-6)


def test_utm_inverse_on_central_meridian_and_equator(spark):
    df = spark.createDataFrame([(500000.0, 0.0)], "x double, y double")
    lon, lat = geo.utm33_to_lonlat(F.col("x"), F.col("y"))
    r = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert r["lon"] == pytest.approx(15.0, abs=1e-12) and r["lat"] == pytest.approx(0.0, abs=1e-12)


def test_point_parsing(spark):
    rows = [("POINT (1 2)",), ("POINT (-10.5 7)",), ("POINT (x y)",), ("point (1 2)",), ("LINESTRING (1 2, 3 4)",)]
    df = spark.createDataFrame(rows, "g string")
    x, y = geo.point_xy(F.col("g"))
    got = [(r[0], r[1]) for r in df.select(x, y).collect()]
    assert got[:3] == [(1.0, 2.0), (-10.5, 7.0), (None, None)]


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def brute_covers(parts, px, py):
    """The same test written plainly: on an edge, or inside by ray casting."""
    for rings in parts:
        edges = [(r[i], r[i + 1]) for r in rings for i in range(len(r) - 1)]
        for (x1, y1), (x2, y2) in edges:
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return True
        inside = False
        for (x1, y1), (x2, y2) in edges:
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
        if inside:
            return True
    return False


def test_polygon_with_hole_and_multipolygon_against_brute_force(spark):
    parts = [[square(0, 0, 10, 10), square(3, 3, 6, 6)], [square(20, 0, 22, 2)]]
    rnd = random.Random(7)
    points = [(float(rnd.randint(-2, 24)), float(rnd.randint(-2, 12))) for _ in range(300)]
    points += [(0.0, 5.0), (3.0, 4.0), (4.0, 4.0), (10.0, 10.0), (21.0, 1.0), (22.0, 2.5), (6.0, 6.0)]
    df = spark.createDataFrame(points, "x double, y double").withColumn(
        "parts", F.array(*[F.flatten(F.array(*[geo.ring_edges(F.array(*[F.array(F.lit(float(a)), F.lit(float(b)))
                                                                         for a, b in ring])) for ring in part]))
                           for part in parts]))
    got = df.select("x", "y", geo.polygon_covers(F.col("parts"), F.col("x"), F.col("y")).alias("c")).collect()
    for r in got:
        assert r["c"] == brute_covers(parts, r["x"], r["y"]), (r["x"], r["y"])
    lookup = {(r["x"], r["y"]): r["c"] for r in got}
    assert lookup[(4.0, 4.0)] is False and lookup[(3.0, 4.0)] is True and lookup[(10.0, 10.0)] is True


def test_edge_meets_rect(spark):
    rect = (0.0, 0.0, 4.0, 4.0)  # xmin, ymin, xmax, ymax
    cases = [
        ((-1, -1, 5, 5), True),     # crosses the box
        ((-5, 5, -1, 5), False),    # left of and above the box
        ((-2, 2, 2, 6), True),      # touches the corner (0, 4)
        ((5, -5, 5, 20), False),    # right of the box
        ((1, 1, 2, 2), True),       # inside
        ((4, -3, 4, -1), False),    # below, on the line x = 4
        ((2, 4, 2, 9), True),       # touches the top edge
    ]
    rows = [tuple(float(v) for v in seg) for seg, _ in cases]
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double")
    e = F.struct("x1", "y1", "x2", "y2")
    got = [r[0] for r in df.select(geo.edge_meets_rect(e, *[F.lit(v) for v in rect])).collect()]
    assert got == [hit for _, hit in cases]


def test_literal_polygon_region(spark):
    region = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    df = spark.createDataFrame([(1.0, 1.0), (4.0, 2.0), (5.0, 1.0)], "x double, y double")
    got = [r[0] for r in df.select(geo.polygon_covers(geo.literal_polygon(region), F.col("x"), F.col("y"))).collect()]
    assert got == [True, True, False]


def test_web_mercator(spark):
    df = spark.createDataFrame([(0.0, 0.0), (15.0, 60.0)], "lon double, lat double")
    x, y = geo.web_mercator(F.col("lon"), F.col("lat"))
    got = df.select(x, y).collect()
    assert got[0][0] == pytest.approx(0.0) and got[0][1] == pytest.approx(0.0, abs=1e-6)
    assert got[1][0] == pytest.approx(6378137 * math.radians(15))
    assert got[1][1] == pytest.approx(6378137 * math.log(math.tan(math.pi / 4 + math.radians(60) / 2)))
