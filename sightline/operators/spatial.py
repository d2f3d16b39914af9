"""Spatial operators: point parsing, search envelope, reprojection, polygon overlay,
envelope pre-filter and lasso selection.

The overlay is an equi-join on the cells of a quadtree, never a nested loop: a polygon
is listed by cells that lie inside it and by smaller ones along its border, which carry
only their own edges. A point falls in one cell per level, and in one of a polygon's cells
at most, so every (point, polygon) candidate appears once. The exact point-in-polygon
test looks at the edges of that cell alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from sightline.functions import geo, vocab
from sightline.functions.columns import ordinal_rank
from sightline.session import bounded_broadcast, checkpointed

# Side of the smallest overlay cells, in metres.
DEFAULT_CELL_M = 250.0
# Edges of a polygon in one cell below which it is not quartered.
EDGES_PER_CELL = 4
# The same in degrees, for polygons drawn on a map.
DEGREE_CELL = 0.00125
# The polygons' index is sent to every executor up to this size, and shuffled beyond it.
BROADCAST_MAX_BYTES = 256 << 20


def point_coordinates(observations: DataFrame, key: str = "export_row", geometry: str = "geometry") -> DataFrame:
    """UTM x and y of every row whose geometry is a WKT point (upper-case ``POINT``)."""
    g = F.col(geometry)
    x, y = geo.point_xy(g)
    return observations.where(g.isNotNull() & (g != "") & g.startswith("POINT")).select(
        key, x.alias("x"), y.alias("y"))


def readable_points(observations: DataFrame, key: str = "export_row", geometry: str = "geometry",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Point rows with both coordinates readable, keeping the columns named in ``carry``."""
    g = F.col(geometry)
    x, y = geo.point_xy(g)
    return (
        observations.where(g.isNotNull() & (g != "") & g.startswith("POINT"))
        .select(key, x.alias("x"), y.alias("y"), *carry)
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def buffered_bbox(points: DataFrame, buffer: float = 0.1) -> DataFrame:
    """Extent of ``points`` (x, y) grown by ``buffer`` of its span on each side, with the
    unbuffered area in km²."""
    ext = points.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                     F.max("y").alias("y1"))
    sx = F.col("x1") - F.col("x0")
    sy = F.col("y1") - F.col("y0")
    return ext.select(
        (F.col("x0") - buffer * sx).alias("xmin"), (F.col("x1") + buffer * sx).alias("xmax"),
        (F.col("y0") - buffer * sy).alias("ymin"), (F.col("y1") + buffer * sy).alias("ymax"),
        (sx * sy / 1_000_000).alias("area_km2"),
    )


def lonlat(points: DataFrame, key: str = "export_row") -> DataFrame:
    """WGS84 longitude and latitude of UTM zone 33N points."""
    lon, lat = geo.utm33_to_lonlat(F.col("x"), F.col("y"))
    return points.select(key, lon.alias("lon"), lat.alias("lat"))


def bbox_outline(bbox: DataFrame) -> DataFrame:
    """The box as a closed five-vertex ring in degrees, with the mean of its four corners."""
    corners = F.array(
        F.struct(F.lit(0).alias("vertex"), F.col("xmin").alias("x"), F.col("ymin").alias("y")),
        F.struct(F.lit(1).alias("vertex"), F.col("xmax").alias("x"), F.col("ymin").alias("y")),
        F.struct(F.lit(2).alias("vertex"), F.col("xmax").alias("x"), F.col("ymax").alias("y")),
        F.struct(F.lit(3).alias("vertex"), F.col("xmin").alias("x"), F.col("ymax").alias("y")),
        F.struct(F.lit(4).alias("vertex"), F.col("xmin").alias("x"), F.col("ymin").alias("y")),
    )
    ring = bbox.select(F.inline(corners))
    lon, lat = geo.utm33_to_lonlat(F.col("x"), F.col("y"))
    degrees = ring.select(F.col("vertex").cast("int").alias("vertex"), lon.alias("lon"), lat.alias("lat"))
    # Five rows: an unpartitioned window is cheap here.
    corner_only = Window.partitionBy()
    four = F.col("vertex") < 4
    return degrees.select(
        "vertex", "lon", "lat",
        F.avg(F.when(four, F.col("lon"))).over(corner_only).alias("centre_lon"),
        F.avg(F.when(four, F.col("lat"))).over(corner_only).alias("centre_lat"),
    )


def _cell(c: Column, size: Column | float) -> Column:
    return F.floor(c / size).cast("long")


def _anchor(size, cx, cy) -> tuple:
    """The point of a cell from which others in it are told to be inside or outside a polygon. It lies off the
    round coordinates that vertices tend to have."""
    return (cx + 0.7236067977) * size, (cy + 0.4142135623) * size


def _odd_crossings(e: np.ndarray, px: float, py: float, qx: float, qy: float) -> bool:
    """Whether the way from p to q, first along x and then along y, crosses an odd number of the edges ``x1, y1, x2, y2``."""
    x1, y1, x2, y2 = e
    flat = e[:, (y1 > py) != (y2 > py)]
    x_at = flat[0] + (py - flat[1]) * (flat[2] - flat[0]) / (flat[3] - flat[1])
    steep = e[:, (x1 > qx) != (x2 > qx)]
    y_at = steep[1] + (qx - steep[0]) * (steep[3] - steep[1]) / (steep[2] - steep[0])
    return bool((np.sum((px < x_at) != (qx < x_at)) + np.sum((y_at <= py) != (y_at <= qy))) % 2)


def edge_columns(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The edges in an array of lists: the number of the list that each is in, and their x1, y1, x2 and y2."""
    edges = lists.flatten()
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists)), [edges.field(n).to_numpy() for n in ("x1", "y1", "x2", "y2")]


@F.arrow_udf(T.BooleanType())
def covered(parts: pa.Array, px: pa.Array, py: pa.Array, qx: pa.Array, qy: pa.Array) -> pa.Array:
    """Whether any part of a polygon in a cell covers p, by its edges there and whether the part has the cell's anchor q inside.

    A point is covered on an edge, or where the way from q to it, first along y and then along x, crosses an odd number of edges.
    """
    row, each = np.repeat(np.arange(len(parts)), pc.list_value_length(parts)), parts.flatten()
    part, (x1, y1, x2, y2) = edge_columns(each.field("edges"))
    px, py, qx, qy = (c.to_numpy()[row[part]] for c in (px, py, qx, qy))
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    on = (cross == 0) & (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2)) & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2))
    with np.errstate(divide="ignore", invalid="ignore"):
        x_at = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        y_at = y1 + (qx - x1) * (y2 - y1) / (x2 - x1)
    along_x = ((y1 > py) != (y2 > py)) & ((px < x_at) != (qx < x_at))
    along_y = ((x1 > qx) != (x2 > qx)) & ((y_at <= py) != (y_at <= qy))
    odd = np.bincount(part[along_x != along_y], minlength=len(each)) % 2 == 1
    inside = each.field("inside").to_numpy(zero_copy_only=False).astype(bool)
    holding = (np.bincount(part[on], minlength=len(each)) > 0) | (inside != odd)
    return pa.array(np.bincount(row[holding], minlength=len(parts)) > 0)


def _meeting(e: np.ndarray, x: float, y: float, size: float) -> np.ndarray:
    """The edges that share a point with a closed square."""
    x1, y1, x2, y2 = e
    near = (np.maximum(x1, x2) >= x) & (np.minimum(x1, x2) <= x + size) & (np.maximum(y1, y2) >= y) & (np.minimum(y1, y2) <= y + size)
    e = e[:, near]
    x1, y1, x2, y2 = e
    sides = np.array([(x2 - x1) * (b - y1) - (y2 - y1) * (a - x1) for a in (x, x + size) for b in (y, y + size)])
    return e[:, ~((sides > 0).all(0) | (sides < 0).all(0))]


def quartered(parts: list[np.ndarray], cell_m: float) -> Iterator[tuple]:
    """``(level, cx, cy, parts)`` of one polygon, each part as ``(inside, edges)``; see :func:`polygon_cells`."""
    everything = np.concatenate(parts, 1)
    (x0, x1), (y0, y1) = ((everything[i::2].min(), everything[i::2].max()) for i in (0, 1))
    level = max(0, math.ceil(math.log2(max(x1 - x0, y1 - y0, cell_m) / cell_m)) - 2)
    size = cell_m * 2.0 ** level
    # From a point beyond the bounds, which is outside every part.
    waiting = [(level, cx, cy, (x1 + size, y1 + size), [(False, e) for e in parts])
               for cx in range(math.floor(x0 / size), math.floor(x1 / size) + 1) for cy in range(math.floor(y0 / size), math.floor(y1 / size) + 1)]
    while waiting:
        level, cx, cy, known, parts = waiting.pop()
        size = cell_m * 2.0 ** level
        anchor = _anchor(size, cx, cy)
        parts = [(inside != _odd_crossings(e, *anchor, *known), _meeting(e, cx * size, cy * size, size)) for inside, e in parts]
        parts = [(inside, e) for inside, e in parts if inside or e.size]
        if filled := [p for p in parts if not p[1].size]:
            yield level, cx, cy, filled[:1]
        elif parts and (not level or sum(e.shape[1] for _, e in parts) <= EDGES_PER_CELL):
            yield level, cx, cy, parts
        elif parts:
            waiting += ((level - 1, 2 * cx + i, 2 * cy + j, anchor, parts) for i in (0, 1) for j in (0, 1))


def polygon_cells(polys: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """The overlay's index: cells of a quadtree that together hold every polygon, ``(OBJECTID, ecotype, level, cx, cy, parts)``.

    A polygon starts in cells a quarter to half as wide as itself, so that few points outside are compared with it. A cell that its border passes is quartered until it
    holds at most ``EDGES_PER_CELL`` edges or is ``cell_m`` wide; a cell wholly inside stays as it is, without edges.
    So a polygon takes rows for its border, not for its area. Each part has the edges that meet the cell, and
    whether the cell's anchor lies inside.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, ecotype, shape in zip(*batch.columns):
                parts = [np.array([part.values.field(n).to_numpy() for n in ("x1", "y1", "x2", "y2")]) for part in shape if len(part.values)]
                rows = [(key.as_py(), ecotype.as_py(), level, cx, cy, [{"inside": inside, "edges": [dict(zip(("x1", "y1", "x2", "y2"), c)) for c in e.T.tolist()]}
                                                                       for inside, e in found])
                        for level, cx, cy, found in (quartered(parts, cell_m) if parts else ())]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, schema.types)], schema=schema)

    edge = pa.struct([(n, pa.float64()) for n in ("x1", "y1", "x2", "y2")])
    part = pa.struct([("inside", pa.bool_()), ("edges", pa.list_(edge))])
    schema = pa.schema([("OBJECTID", pa.int64()), ("ecotype", pa.int32()), ("level", pa.int32()), ("cx", pa.int64()), ("cy", pa.int64()), ("parts", pa.list_(part))])
    # Few files hold many polygons, and each takes a while, so they are dealt out first.
    shaped = (polys.where(F.col("xmin").isNotNull()).select(F.col("OBJECTID").cast("long"), F.col("ecotype").cast("int"), "edges")
              .repartition(int(polys.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return shaped.mapInArrow(listed, from_arrow_schema(schema))


def overlay(points: DataFrame, polys: DataFrame, ecotypes: Iterable[int] | None = (4,),
            cell_m: float = DEFAULT_CELL_M, key: str = "export_row", carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of point rows and the polygons that cover them (boundary in, hole interiors out).

    ``points`` has ``key``, ``x`` and ``y``; ``polys`` is the polygon table. Returns
    ``key``, ``OBJECTID``, ``ecosystem_type`` and the point columns named in ``carry``;
    a point in two polygons gives two rows.
    """
    chosen = polys.where(F.col("edges").isNotNull())
    if ecotypes is not None:
        chosen = chosen.where(F.col("ecotype").isin(*[int(e) for e in ecotypes]))
    index = checkpointed(polygon_cells(chosen, cell_m))
    # An edge takes 48 bytes as a row of four numbers, a cell and its part about 128.
    edges = F.aggregate("parts", F.lit(0), lambda n, p: n + F.size(p["edges"]))
    by_level = index.groupBy("level").agg(F.sum(edges * 48 + 128).alias("bytes")).collect()
    if sum(r["bytes"] for r in by_level) <= BROADCAST_MAX_BYTES:
        index = F.broadcast(index)
    px, py = F.col("x"), F.col("y")
    sizes = {r["level"]: cell_m * 2.0 ** r["level"] for r in by_level} or {0: cell_m}
    cells = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), _cell(px, size).alias("cx"), _cell(py, size).alias("cy"))
                                for level, size in sizes.items())))
    anchor = _anchor(F.pow(F.lit(2.0), F.col("level")) * cell_m, F.col("cx"), F.col("cy"))
    return (
        points.where(px.isNotNull() & py.isNotNull()).select(key, "x", "y", *carry, cells.alias("_cell"))
        .select("*", "_cell.*").drop("_cell")
        .join(index, ["level", "cx", "cy"])
        .where(covered("parts", px, py, *anchor))
        .select(key, "OBJECTID", F.col("ecotype").cast("int").alias("ecosystem_type"), *carry)
    )


def envelope_filter(polys: DataFrame, bbox: DataFrame) -> DataFrame:
    """Polygons whose area or boundary shares a point with the closed envelope.

    The one-row envelope is computed first and enters the plan as four literals, so
    the bounds test is a plain filter ahead of the exact edge tests.
    """
    box = bbox.first()
    if box is None or box["xmin"] is None:
        return polys.select("OBJECTID", "ecotype").limit(0)
    xmin, ymin, xmax, ymax = (F.lit(float(box[c])) for c in ("xmin", "ymin", "xmax", "ymax"))
    near = polys.where(
        F.col("edges").isNotNull()
        & (F.col("xmax") >= xmin) & (F.col("xmin") <= xmax) & (F.col("ymax") >= ymin) & (F.col("ymin") <= ymax))
    return near.where(geo.polygon_meets_rect(F.col("edges"), xmin, ymin, xmax, ymax)).select(
        "OBJECTID", "ecotype")


def region_select(rows: DataFrame, region: Sequence[tuple[float, float]],
                  lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows whose (longitude, latitude) lies inside a literal lasso polygon or on its boundary.

    Planar geometry in degrees; an empty region selects nothing.
    """
    if not region:
        return rows.limit(0)
    xs = [float(v[0]) for v in region]
    ys = [float(v[1]) for v in region]
    shape = geo.literal_polygon(list(region))
    x, y = F.col(lon), F.col(lat)
    return rows.where(
        x.isNotNull() & y.isNotNull()
        & (x >= min(xs)) & (x <= max(xs)) & (y >= min(ys)) & (y <= max(ys))
        & geo.polygon_covers(shape, x, y))


def polygon_values(pairs: DataFrame, polys: DataFrame) -> DataFrame:
    """For every polygon, the highest value class among the rows inside it (``pairs``, with ``Art`` and
    ``Verdi_M1941``), and how many species have it."""
    rank = F.struct(ordinal_rank(F.col("Verdi_M1941"), vocab.VALUE_CLASSES), F.col("Verdi_M1941").isNull(), F.col("Verdi_M1941").alias("value"))
    species = pairs.groupBy("OBJECTID", "Verdi_M1941", "Art").agg(F.count(F.lit(1)).alias("n")).withColumn("rank", rank)
    inside = species.withColumn("top", F.min("rank").over(Window.partitionBy("OBJECTID"))).groupBy("OBJECTID").agg(
        F.first("top.value").alias("Verdi_M1941"), F.count(F.when(F.col("rank") == F.col("top"), F.col("Art"))).alias("value_species"),
        F.count_distinct("Art").alias("species"), F.sum("n").alias("observations"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return polys.select("OBJECTID", "ecotype").join(inside, "OBJECTID", "left").select(
        "OBJECTID", "ecotype", "Verdi_M1941", *map(zero, ("value_species", "species", "observations")))


def drawn_regions(selections: DataFrame) -> DataFrame:
    """The polygons of saved selections in degrees, as the overlay reads them, with ``OBJECTID`` for ``selection_id``.

    Regions with a null in them or fewer than three corners are left out.
    """
    corners = F.transform("region", lambda c: F.array(c["longitude"], c["latitude"]))
    closed = F.when(F.element_at("region", 1) == F.element_at("region", -1), 1).otherwise(0)
    unread = F.exists("region", lambda c: c.isNull() | c["longitude"].isNull() | c["latitude"].isNull())
    return selections.where((F.size("region") > 2) & ~unread).where(F.size("region") - closed > 2).select(
        F.col("selection_id").alias("OBJECTID"), F.lit(0).alias("ecotype"), F.array(geo.ring_edges(corners)).alias("edges"),
        F.array_min("region.longitude").alias("xmin"), F.array_max("region.longitude").alias("xmax"),
        F.array_min("region.latitude").alias("ymin"), F.array_max("region.latitude").alias("ymax"))


def rows_in_regions(clean: DataFrame, selections: DataFrame, key: str, carry: Sequence[str] = ()) -> DataFrame:
    """``selection_id`` and ``key`` of the rows inside each selection's polygon, with the columns named in ``carry``."""
    points = clean.select(key, F.col("longitude").alias("x"), F.col("latitude").alias("y"), *carry)
    inside = overlay(points, drawn_regions(selections), None, DEGREE_CELL, key, carry)
    return inside.select(F.col("OBJECTID").alias("selection_id"), key, *carry)


def selected_positions(clean: DataFrame, selections: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(selection_id, position)`` of the rows that each saved selection picks, by their positions or
    by the polygon drawn on the map, each row once per selection, with the columns named in ``carry``.

    Rows inside polygons are by far the most, so they stay where they are found; only the listed positions move.
    """
    listed = checkpointed(selections.select("selection_id", F.explode("positions").alias("position")).where("position is not null").distinct())
    listed = bounded_broadcast(listed)
    inside = rows_in_regions(clean, selections, "position", carry)
    if selections.groupBy("selection_id").count().where("count > 1").head(1):
        inside = inside.distinct()  # polygons that share an id may overlap
    twice = inside["selection_id"].eqNullSafe(listed["selection_id"]) & (inside["position"] == listed["position"])
    return inside.join(listed, twice, "left_anti").unionByName(clean.select("position", *carry).join(listed, "position"))
