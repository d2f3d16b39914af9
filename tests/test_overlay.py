"""The overlay on hand-made polygons: large ones, holes, several parts, and points on borders."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sightline.functions import geo
from sightline.operators import spatial

POLYGON = "OBJECTID long, ecotype int, rings array<array<array<array<double>>>>"


def circle(x: float, y: float, radius: float, corners: int) -> list[list[float]]:
    return [[x + radius * math.cos(2 * math.pi * i / corners), y + radius * math.sin(2 * math.pi * i / corners)] for i in range(corners)]


def table(spark, polygons: list[tuple]):
    """Polygons from parts, each a list of rings."""
    rows = spark.createDataFrame(polygons, POLYGON)
    pairs = F.flatten(F.flatten("rings"))
    bounds = {name: pick(F.transform(pairs, lambda p: p[i])) for name, pick, i in (
        ("xmin", F.array_min, 0), ("xmax", F.array_max, 0), ("ymin", F.array_min, 1), ("ymax", F.array_max, 1))}
    edges = F.transform("rings", lambda part: F.flatten(F.transform(part, geo.ring_edges)))
    return rows.withColumns(bounds).withColumn("edges", edges).drop("rings")


def shapes() -> list[tuple]:
    square = lambda x, y, s: [[float(x + i * s), float(y + j * s)] for i, j in ((0, 0), (1, 0), (1, 1), (0, 1))]
    return [
        (1, 4, [[circle(0, 0, 500_000, 1000), circle(1000, 2000, 90_000, 700), square(-300_000, 0, 2000)]]),
        (2, 4, [[square(0, 0, 1000)], [square(1000, 0, 1000)], [circle(40_000, 0, 30_000, 50)]]),
        (3, 4, [[[[-2000.0, -2000.0], [6000.0, 0.0], [-2000.0, 2000.0], [0.0, 0.0]]]]),
        (4, 4, [[square(-250_000, -250_000, 500_000), square(-250_000, -250_000, 250_000)]]),
    ]


def test_pairs_equal_a_test_of_every_edge(spark):
    polys = table(spark, shapes()).cache()
    grid = [(float(x), float(y)) for x in range(-510_000, 510_001, 30_000) for y in range(-510_000, 510_001, 30_000)]
    near = [(float(x), float(y)) for x in range(-2500, 6501, 250) for y in range(-2500, 2501, 250)]
    rim = [(x + d, y) for x, y in circle(0, 0, 500_000, 400) + circle(1000, 2000, 90_000, 140) for d in (-20.0, 0.0, 20.0)]
    points = spark.createDataFrame([(i, *p, "kept") for i, p in enumerate(grid + near + rim)], "export_row long, x double, y double, note string")
    got = [(r["export_row"], r["OBJECTID"]) for r in spatial.overlay(points, polys, carry=["note"]).collect()]
    want = points.crossJoin(polys).where(geo.polygon_covers(F.col("edges"), F.col("x"), F.col("y"))).select("export_row", "OBJECTID")
    assert len(got) == len(set(got)) > 2000
    assert set(got) == set(map(tuple, want.collect()))


def test_index_grows_with_the_border_not_the_area(spark):
    polys = table(spark, shapes()[:1])
    rows = spatial.polygon_cells(polys).select("level", F.aggregate("parts", F.lit(0), lambda n, p: n + F.size(p["edges"])).alias("edges")).collect()
    # The polygon covers 12 million of the smallest cells and has 1704 edges.
    assert len(rows) < 3000 and sum(r["edges"] for r in rows) < 3 * 1704
    assert max(r["edges"] for r in rows) <= spatial.EDGES_PER_CELL and any(r["edges"] == 0 for r in rows)


def test_cells_fit_a_polygon_with_few_corners(spark):
    cells = spatial.polygon_cells(table(spark, [(1, 4, [[circle(0, 0, 10_000, 12)]])])).collect()
    assert sum((spatial.DEFAULT_CELL_M * 2 ** r["level"]) ** 2 for r in cells) < 4 * math.pi * 10_000 ** 2


def test_no_polygon_of_the_chosen_type(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "export_row long, x double, y double")
    assert spatial.overlay(points, table(spark, shapes()), ecotypes=[9]).count() == 0
