"""Stored pixel counts of the map, against a direct count of the points."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from sightline.operators import density


def direct(points: list[tuple], zoom: int, box: tuple | None) -> dict[tuple, tuple]:
    """Pixels by the map's formula for longitude and latitude, with their intensity."""
    side = 256 * 2 ** zoom

    def pixel(lon: float, lat: float) -> tuple:
        x, y = lon / 360 + 0.5, 0.5 - math.asinh(math.tan(math.radians(lat))) / (2 * math.pi)
        return min(int(x * side), side - 1), min(int(y * side), side - 1)

    counts = Counter(pixel(*p) for p in points if abs(p[1]) < 85.05 and abs(p[0]) <= 180)
    if box:
        (left, top), (right, bottom) = pixel(box[0], box[3]), pixel(box[2], box[1])
        counts = {p: n for p, n in counts.items() if left <= p[0] <= right and top <= p[1] <= bottom}
    return {p: (n, sum(m <= n for m in counts.values()) / len(counts)) for p, n in counts.items()}


@pytest.mark.parametrize("box", [None, (5.0, 58.0, 12.5, 63.0)])
def test_every_zoom_equals_a_direct_count(spark, box):
    rng = random.Random(8)
    places = [(rng.uniform(4, 31), rng.uniform(57, 71)) for _ in range(60)]
    points = [rng.choice(places) for _ in range(300)] + [(10.0 + i / 1e4, 60.0) for i in range(50)]
    points += [(180.0, 0.001), (-179.99, -80.0), (10.0, 89.0), (10.0, -86.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(999, None, 60.0)], "export_row long, longitude double, latitude double")
    zooms = [0, 3, 7, 12]
    pyramid = density.tile_pyramid(density.mercator_points(rows), zooms)
    found: dict[int, dict] = {z: {} for z in zooms}
    for r in density.viewport(pyramid, zooms, box).collect():
        found[r["zoom"]][r["px"], r["py"]] = (r["count"], pytest.approx(r["intensity"]))
    assert found == {z: direct(points, z, box) for z in zooms}
    assert {r[0] for r in pyramid.groupBy("zoom").sum("count").select("sum(count)").collect()} == {len(points) - 2}
