"""Point density: raster counts in Web Mercator, spreading of sparse pixels, histogram
equalisation, and hexagon bins.

The raster is bounded by its pixel grid (900 × 700 by default), not by the data:
observations are reduced to one row per non-empty pixel by a grouped count with
map-side combine, and every later step works on those pixels. Extents come from
one aggregation pass and enter the plan as literals (four numbers).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import geo
from sightline.session import checkpointed, staging_path


def mercator_points(rows: DataFrame, key: str = "export_row") -> DataFrame:
    """Web Mercator metres of rows with a latitude and longitude."""
    x, y = geo.web_mercator(F.col("longitude"), F.col("latitude"))
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        key, x.alias("x_webmercator"), y.alias("y_webmercator"))


def _bin(v: Column, lo: float, hi: float, n: int) -> Column:
    span = hi - lo
    if span == 0:
        return F.lit(0)
    idx = F.floor((v - F.lit(lo)) / F.lit(span) * F.lit(n))
    return F.least(idx, F.lit(n - 1)).cast("int")


def extent(points: DataFrame, x: str, y: str) -> tuple:
    """(min x, max x, min y, max y) of ``points`` in one aggregation pass; Nones when empty."""
    row = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    return tuple(row)


def density_raster(points: DataFrame, width: int = 900, height: int = 700,
                   x: str = "x_webmercator", y: str = "y_webmercator") -> DataFrame:
    """Rows per pixel of a ``width`` × ``height`` grid over the points' extent; empty pixels omitted.

    The four extent numbers are gathered in one aggregation and bound into the plan as
    literals; the binning pass then groups with map-side combine.
    """
    x0, x1, y0, y1 = extent(points, x, y)
    schema = "ix int, iy int, count long"
    if x0 is None:
        return points.sparkSession.createDataFrame([], schema)
    return points.groupBy(_bin(F.col(x), x0, x1, width).alias("ix"), _bin(F.col(y), y0, y1, height).alias("iy")).agg(
        F.count(F.lit(1)).alias("count"))


def density_equalize(raster: DataFrame, value: str = "count") -> DataFrame:
    """Histogram-equalised intensity: the share of non-empty pixels with a value less than or
    equal to this pixel's. Computed on the histogram of values (one row per distinct value)."""
    hist = raster.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cdf = hist.select(value, (F.sum("_n").over(running) / F.sum("_n").over(Window.partitionBy())).alias("intensity"))
    return raster.join(F.broadcast(cdf), value).select("ix", "iy", value, "intensity")


def _map_pixels(zoom: int) -> int:
    return 256 << zoom


def tile_pyramid(points: DataFrame, zooms: Sequence[int], x: str = "x_webmercator", y: str = "y_webmercator") -> DataFrame:
    """The rows per map pixel at every zoom, ``(zoom, px, py, count)``, as a stored table.

    The map is the Web Mercator square of ``256 * 2**zoom`` pixels a side, counted from its north-west corner.
    Points are read once, for the deepest zoom; each other zoom adds up the pixels of the next deeper one. The
    table is laid out by zoom and by tiles of 256 pixels, so that a viewport reads few of its files and row groups.
    """
    spark, deepest = points.sparkSession, max(zooms)
    edge, side = math.pi * geo.WEB_MERCATOR_R, _map_pixels(deepest)
    pixel = lambda v: F.least(F.floor(v / F.lit(2 * edge) * F.lit(side)), F.lit(side - 1)).cast("long")
    level = checkpointed(points.where((F.abs(x) <= edge) & (F.abs(y) <= edge)).groupBy(
        pixel(F.col(x) + edge).alias("px"), pixel(F.lit(edge) - F.col(y)).alias("py")).agg(F.count(F.lit(1)).alias("count")))
    path = staging_path(spark, "tile-counts")
    for zoom in range(deepest, min(zooms) - 1, -1):
        if zoom < deepest:
            level = checkpointed(level.groupBy(F.shiftright("px", 1).alias("px"), F.shiftright("py", 1).alias("py")).agg(F.sum("count").alias("count")))
        if zoom in zooms:
            tile = [F.shiftright("py", 8), F.shiftright("px", 8), "py", "px"]
            level.repartitionByRange(*tile).sortWithinPartitions(*tile).write.parquet(f"{path}/zoom={zoom}")
    return spark.read.schema("px long, py long, count long, zoom int").option("basePath", path).parquet(path)


def _corner_pixel(lon: float, lat: float, zoom: int) -> tuple[int, int]:
    """The pixel of a point in degrees; beyond the map, the number that its grid would have there."""
    side = _map_pixels(zoom)
    x = math.radians(lon) / (2 * math.pi) + 0.5
    y = 0.5 - math.log(math.tan(math.pi / 4 + math.radians(max(-89.9, min(89.9, lat))) / 2)) / (2 * math.pi)
    return tuple(side - 1 if v == 1 else math.floor(v * side) for v in (x, y))


def viewport(pyramid: DataFrame, zooms: Sequence[int], box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """The stored pixels that a map window shows, with their intensity among those shown at the same zoom.

    ``box`` is west, south, east and north in degrees; without it the whole map is shown.
    """
    shown = F.col("zoom").isin(*zooms)
    if box is not None:
        west, south, east, north = box
        windows = []
        for zoom in zooms:
            (left, top), (right, bottom) = _corner_pixel(west, north, zoom), _corner_pixel(east, south, zoom)
            windows.append((F.col("zoom") == zoom) & F.col("px").between(left, right) & F.col("py").between(top, bottom))
        shown = reduce(Column.__or__, windows)
    pixels = pyramid.where(shown)
    hist = pixels.groupBy("zoom", "count").agg(F.count(F.lit(1)).alias("n"))
    zoom = Window.partitionBy("zoom")
    share = F.sum("n").over(zoom.orderBy("count").rowsBetween(Window.unboundedPreceding, Window.currentRow)) / F.sum("n").over(zoom)
    return pixels.join(hist.select("zoom", "count", share.alias("intensity")), ["zoom", "count"]).select("zoom", "px", "py", "count", "intensity")


def nearest_neighbour_distance(raster: DataFrame, reach: int) -> DataFrame:
    """Chebyshev distance from each pixel to its nearest other pixel, null beyond ``reach``.

    For every pixel and every row offset within ``reach`` a probe is placed in that row;
    per raster row, windows ordered by column find the nearest pixel left and right of
    each probe. Work is bounded by pixels × (2 × reach + 1).
    """
    targets = raster.select(F.col("iy").alias("row"), F.col("ix").alias("x"),
                            F.lit(None).cast("int").alias("dy"), F.lit(None).cast("int").alias("sx"),
                            F.lit(None).cast("int").alias("sy"), F.col("ix").alias("tx"))
    probes = raster.select(
        "ix", "iy", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("dy")
    ).select((F.col("iy") + F.col("dy")).alias("row"), F.col("ix").alias("x"), "dy",
             F.col("ix").alias("sx"), F.col("iy").alias("sy"), F.lit(None).cast("int").alias("tx"))
    both = targets.unionByName(probes)
    by_row = Window.partitionBy("row").orderBy("x")
    left = F.max("tx").over(by_row.rangeBetween(Window.unboundedPreceding, -1))
    right = F.min("tx").over(by_row.rangeBetween(1, Window.unboundedFollowing))
    here = F.count("tx").over(by_row.rangeBetween(0, 0)) > 0
    ady = F.abs(F.col("dy"))
    # least() skips nulls, so a side without a pixel drops out; no pixel on either side gives null.
    side = F.least(
        F.when(F.col("_left").isNotNull(), F.greatest(ady, F.col("x") - F.col("_left"))),
        F.when(F.col("_right").isNotNull(), F.greatest(ady, F.col("_right") - F.col("x"))),
    )
    dist = F.when((F.col("dy") != 0) & F.col("_here"), ady).otherwise(side)
    measured = (
        both.select("*", left.alias("_left"), right.alias("_right"), here.alias("_here"))
        .where(F.col("sx").isNotNull())
        .select("sx", "sy", dist.alias("d"))
    )
    per_pixel = measured.groupBy(F.col("sx").alias("ix"), F.col("sy").alias("iy")).agg(F.min("d").alias("d"))
    return per_pixel.select("ix", "iy", F.when(F.col("d") <= reach, F.col("d")).alias("d"))


def spread_radius(raster: DataFrame, max_px: int = 10, threshold: float = 0.95) -> int:
    """The spreading radius.

    For r = 1 to ``max_px`` the density is the share of non-empty pixels with another
    within 2r on both axes; the first r whose density passes ``threshold`` gives
    radius r − 1, otherwise the radius is ``max_px``.
    """
    nn = nearest_neighbour_distance(raster, 2 * max_px)
    shares = nn.agg(F.array(*[
        (F.count_if(F.col("d") <= 2 * r) / F.count(F.lit(1))) for r in range(1, max_px + 1)
    ]).alias("share"))
    passing = F.filter(F.sequence(F.lit(1), F.lit(max_px)),
                       lambda r: F.element_at(F.col("share"), r) > F.lit(threshold))
    radius = F.coalesce(F.try_element_at(passing, F.lit(1)) - 1, F.lit(max_px)).cast("int")
    return int(shares.select(radius).first()[0])


def density_spread(raster: DataFrame, max_px: int = 10, threshold: float = 0.95,
                   width: int = 900, height: int = 700) -> DataFrame:
    """Spread every pixel's count over a disc of the chosen radius and add overlaps.

    Returns ``ix``, ``iy``, ``count`` (the spread sum) and ``radius``. The raster is
    checkpointed first, since the radius search and the spreading both read it. Offsets
    of a disc are generated per pixel, so the work is pixels × disc size, both bounded.
    """
    raster = checkpointed(raster)
    radius = spread_radius(raster, max_px, threshold)
    disc = [(dx, dy) for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)
            if dx * dx + dy * dy <= radius * radius]
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in disc])
    spread = (
        raster.select("ix", "iy", "count", F.inline(offsets))
        .select((F.col("ix") + F.col("dx")).alias("ix"), (F.col("iy") + F.col("dy")).alias("iy"), "count")
        .where((F.col("ix") >= 0) & (F.col("ix") < width) & (F.col("iy") >= 0) & (F.col("iy") < height))
    )
    return spread.groupBy("ix", "iy").agg(F.sum("count").alias("count")).withColumn("radius", F.lit(radius))


def hexbin(rows: DataFrame, mode: str = "count", nx: int = 15) -> DataFrame:
    """Rows or summed ``Antall`` per hexagon of an ``nx``-across grid over the data extent.

    Points are projected to x = radians(longitude), y = atanh(sin(radians(latitude))).
    The x range is padded by 1e-9 of its span; hexagons are regular (dy = dx·√3) and
    the grid is centred vertically. Each point takes the nearer of two lattice
    candidates; cells are identified by their centre (cu, cv) in grid units.
    """
    if mode not in ("count", "sum"):
        raise ValueError("mode must be count or sum")
    pts = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.radians("longitude").alias("x"), F.atanh(F.sin(F.radians("latitude"))).alias("y"),
        F.col("Antall"))
    x0, x1, y0, y1 = extent(pts, "x", "y")
    if x0 is None:
        return rows.sparkSession.createDataFrame([], "cu double, cv double, value long")
    pad = (x1 - x0) * 1e-9
    xmin, xmax = x0 - pad, x1 + pad
    span_x, span_y = xmax - xmin, y1 - y0
    if span_x > 0:
        dx = span_x / nx
    elif span_y > 0:
        dx = span_y / nx
    else:
        dx = math.radians(1.0)
    dy = dx * math.sqrt(3)
    ny = math.ceil(span_y / dy)
    ymin = y0 - (y0 + dy * ny - y1) / 2
    u = (F.col("x") - F.lit(xmin)) / F.lit(dx)
    v = (F.col("y") - F.lit(ymin)) / F.lit(dy)
    u1, v1 = F.bround(u, 0), F.bround(v, 0)
    u2, v2 = F.floor(u) + 0.5, F.floor(v) + 0.5
    d1 = (u - u1) * (u - u1) + 3.0 * (v - v1) * (v - v1)
    d2 = (u - u2) * (u - u2) + 3.0 * (v - v2) * (v - v2)
    first = d1 < d2
    value = F.count(F.lit(1)) if mode == "count" else F.coalesce(F.sum("Antall"), F.lit(0))
    return pts.groupBy(
        F.when(first, u1).otherwise(u2).cast("double").alias("cu"),
        F.when(first, v1).otherwise(v2).cast("double").alias("cv"),
    ).agg(value.cast("long").alias("value"))
