"""Reports on saved map regions, on hand-made rows and against plain geometry."""

from __future__ import annotations

import datetime
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sightline.functions import geo

SELECTIONS = "selection_id long, region array<struct<longitude: double, latitude: double>>, positions array<long>"
SQUARE = [(15.0, 68.0), (15.1, 68.0), (15.1, 68.05), (15.0, 68.05)]


def test_projection_returns_to_the_same_metres(spark):
    rng = random.Random(3)
    places = [(rng.uniform(-500_000, 1_300_000), rng.uniform(6_300_000, 8_900_000)) for _ in range(300)] + [(500_000.0, 0.0)]
    x, y = geo.lonlat_to_utm33(*geo.utm33_to_lonlat(F.col("x"), F.col("y")))
    for r in spark.createDataFrame(places, "x double, y double").select("x", "y", x.alias("x2"), y.alias("y2")).collect():
        assert math.hypot(r["x"] - r["x2"], r["y"] - r["y2"]) < 1e-5


def _nearest(ring: list, p: tuple) -> float:
    """Metres from a point to a polygon, 0 inside."""
    inside, least = False, math.inf
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > p[1]) != (by > p[1]) and p[0] < ax + (p[1] - ay) * (bx - ax) / (by - ay):
            inside = not inside
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = max(0.0, min(1.0, ((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / length)) if length else 0.0
        least = min(least, math.dist(p, (ax + t * (bx - ax), ay + t * (by - ay))))
    return 0.0 if inside or least <= 0.01 else least
