"""Geometry as column expressions: WKT point parsing, UTM zone 33N to WGS84, Web
Mercator, and point-in-polygon and rectangle tests over edge arrays.

Polygons are held as ``array<array<struct<x1, y1, x2, y2>>>``: one array of edges
per polygon part, holding the edges of the outer ring and of every hole. The
tests run as Spark higher-order functions inside whole-stage code generation; no
geometry library and no Python UDF is involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# GRS80 ellipsoid and the UTM zone 33N projection (EPSG:25833).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
UTM_K0 = 0.9996
UTM33_LON0 = 15.0
UTM_FALSE_EASTING = 500000.0

# Sphere radius of Web Mercator (EPSG:3857).
WEB_MERCATOR_R = 6378137.0

EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])
PARTS = T.ArrayType(T.ArrayType(EDGE))

_NUMBER = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
_POINT = r"^POINT \(\s*([^\s()]+)(?:\s+([^\s()]+))?"


def point_xy(wkt: Column) -> tuple[Column, Column]:
    """x and y of a WKT ``POINT (x y)``; each null when it cannot be read."""
    x, y = (F.regexp_extract(wkt, _POINT, i) for i in (1, 2))
    return F.when(x.rlike(_NUMBER), x.try_cast("double")), F.when(y.rlike(_NUMBER), y.try_cast("double"))


def _inverse_series(n: float) -> tuple[float, list[float], list[float]]:
    """Rectifying radius and the Krüger series coefficients of the inverse projection (to n^4)."""
    n2, n3, n4 = n * n, n ** 3, n ** 4
    a_rect = GRS80_A / (1 + n) * (1 + n2 / 4 + n4 / 64)
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440,
        17 * n3 / 480 - 37 * n4 / 840,
        4397 * n4 / 161280,
    ]
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
        56 * n3 / 15 - 136 * n4 / 35,
        4279 * n4 / 630,
    ]
    return a_rect, beta, delta


def utm33_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """WGS84 longitude and latitude in degrees of UTM zone 33N metres.

    Inverse transverse Mercator by the Krüger series (Karney 2011) on GRS80, with
    ETRS89 taken as WGS84. The series terms are column arithmetic.
    """
    f = 1 / GRS80_INV_F
    n = f / (2 - f)
    a_rect, beta, delta = _inverse_series(n)
    xi = y / (UTM_K0 * a_rect)
    eta = (x - UTM_FALSE_EASTING) / (UTM_K0 * a_rect)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(delta, start=1):
        lat = lat + F.lit(d) * F.sin(2 * j * chi)
    lon = F.lit(math.radians(UTM33_LON0)) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(lon), F.degrees(lat)


def lonlat_to_utm33(lon: Column, lat: Column) -> tuple[Column, Column]:
    """UTM zone 33N metres of WGS84 degrees, the inverse of :func:`utm33_to_lonlat`."""
    f = 1 / GRS80_INV_F
    n, e = f / (2 - f), math.sqrt(f * (2 - f))
    a_rect = _inverse_series(n)[0]
    alpha = [
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140,
        49561 * n ** 4 / 161280,
    ]
    s, away = F.sin(F.radians(lat)), F.radians(lon - UTM33_LON0)
    t = F.sinh(F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s))  # tangent of the conformal latitude
    xi_p = F.atan2(t, F.cos(away))
    eta_p = F.asinh(F.sin(away) / F.hypot(t, F.cos(away)))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(alpha, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    return F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * a_rect) * eta, F.lit(UTM_K0 * a_rect) * xi


def web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Web Mercator metres of WGS84 degrees."""
    x = F.lit(WEB_MERCATOR_R) * F.radians(lon)
    y = F.lit(WEB_MERCATOR_R) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def ring_edges(ring: Column) -> Column:
    """Edges of a ring given as ``array<array<double>>`` of (x, y) pairs, closing it if open."""
    n, first, last = F.size(ring), F.element_at(ring, 1), F.element_at(ring, -1)
    closed = (F.element_at(first, 1) == F.element_at(last, 1)) & (F.element_at(first, 2) == F.element_at(last, 2))
    following = F.slice(ring, F.lit(2), n - 1)
    # Two lists side by side, since an expression that picks corners by number works out the whole ring for each.
    edges = F.zip_with(
        F.when(closed, F.slice(ring, F.lit(1), n - 1)).otherwise(ring), F.when(closed, following).otherwise(F.concat(following, F.array(first))),
        lambda a, b: F.struct(F.element_at(a, 1).alias("x1"), F.element_at(a, 2).alias("y1"), F.element_at(b, 1).alias("x2"), F.element_at(b, 2).alias("y2")))
    return F.when(n >= 2, edges).otherwise(F.array().cast(T.ArrayType(EDGE)))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return (
        (cross == 0)
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def _crosses(e: Column, px: Column, py: Column) -> Column:
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    # The division only runs for straddling edges, whose y1 and y2 differ.
    return F.when(straddles, px < x_at).otherwise(F.lit(False))


def part_covers(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies inside the part or on its boundary (holes excluded).

    Boundary first (an exact collinearity and extent test per edge), then the
    even-odd rule over the edges of all rings of the part.
    """
    on_boundary = F.exists(edges, lambda e: _on_edge(e, px, py))
    crossings = F.size(F.filter(edges, lambda e: _crosses(e, px, py)))
    return on_boundary | (crossings % 2 == 1)


def polygon_covers(parts: Column, px: Column, py: Column) -> Column:
    """True when any part of a (multi)polygon covers the point."""
    return F.exists(parts, lambda p: part_covers(p, px, py))


def edge_meets_rect(e: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """True when a closed segment shares a point with a closed axis-aligned rectangle.

    Separating-axis test: the extents must overlap on both axes, and the four
    corners must not lie strictly on one side of the segment's line.
    """
    overlap = (
        (F.greatest(e["x1"], e["x2"]) >= xmin) & (F.least(e["x1"], e["x2"]) <= xmax)
        & (F.greatest(e["y1"], e["y2"]) >= ymin) & (F.least(e["y1"], e["y2"]) <= ymax)
    )

    def side(cx, cy):
        return (e["x2"] - e["x1"]) * (cy - e["y1"]) - (e["y2"] - e["y1"]) * (cx - e["x1"])

    sides = [side(xmin, ymin), side(xmax, ymin), side(xmax, ymax), side(xmin, ymax)]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for s in sides[1:]:
        all_pos = all_pos & (s > 0)
        all_neg = all_neg & (s < 0)
    return overlap & ~all_pos & ~all_neg


def polygon_meets_rect(parts: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """True when a (multi)polygon's area or boundary shares a point with a closed rectangle:
    an edge meets the rectangle, or the rectangle lies inside the polygon."""
    edge_hit = F.exists(parts, lambda p: F.exists(p, lambda e: edge_meets_rect(e, xmin, ymin, xmax, ymax)))
    return edge_hit | polygon_covers(parts, xmin, ymin)


def literal_polygon(vertices: list[tuple[float, float]]) -> Column:
    """A literal one-part polygon (edge array) from a list of (x, y) vertices."""
    pts = [(float(x), float(y)) for x, y in vertices]
    if pts and pts[0] != pts[-1]:
        pts.append(pts[0])
    edges = [
        F.struct(F.lit(a[0]).alias("x1"), F.lit(a[1]).alias("y1"), F.lit(b[0]).alias("x2"), F.lit(b[1]).alias("y2"))
        for a, b in zip(pts, pts[1:])
    ]
    return F.array(F.array(*edges)) if edges else F.array().cast(PARTS)
