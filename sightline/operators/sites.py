"""Breeding sites: breeding sightings of a species that are linked by short distances.

Sightings of a species in one small square are always close enough, so a site is a set of
squares. Squares near each other are linked when their closest sightings are. For that, a
square needs only its outermost sightings: of those with the same y, for instance, the one
farthest right decides about the squares to its right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.cleaning import value_rank
from sightline.operators.components import components
from sightline.operators.spatial import readable_points
from sightline.session import checkpointed

# Squares per side of the distance: the diagonal of a square stays below the distance.
SQUARES = 1.5
# Half of the squares around one that may hold a sighting in reach; the others link back.
AROUND = [(0, 1), (0, 2), *((dx, dy) for dx in (1, 2) for dy in range(-2, 3))]
# Pairs of sightings compared at once.
PAIRS = 4096


def within(a: np.ndarray, b: np.ndarray, distance: float) -> bool:
    """Whether any point of ``a`` lies at most ``distance`` from one of ``b`` (arrays of x and y rows)."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        gap = np.maximum(0, np.maximum(a.min(1) - b.max(1), b.min(1) - a.max(1)))
        if np.hypot(*gap) > distance:
            continue
        if a.shape[1] * b.shape[1] <= PAIRS:
            if (np.hypot(*(a[:, :, None] - b[:, None, :])) <= distance).any():
                return True
            continue
        if a.shape[1] < b.shape[1]:
            a, b = b, a
        a = a[:, a[np.ptp(a, 1).argmax()].argsort()]
        half = a.shape[1] // 2
        waiting += [(a[:, :half], b), (a[:, half:], b)]
    return False


def _outermost(points: DataFrame) -> DataFrame:
    """Per square, its least row and the sightings that decide about the squares on each side."""

    def ends(along: str, across: str, low: str, high: str) -> DataFrame:
        lines = points.groupBy("Art", "cx", "cy", across).agg(F.min(along).alias("lo"), F.max(along).alias("hi"), F.min("export_row").alias("row"))

        def listed(end: str) -> Column:
            return F.collect_list(F.struct(*(F.col(end if c == along else across).alias(c) for c in ("x", "y"))))

        return lines.groupBy("Art", "cx", "cy").agg(F.min("row").alias("node"), listed("lo").alias(low), listed("hi").alias(high))

    return ends("x", "y", "left", "right").join(ends("y", "x", "bottom", "top").drop("node"), ["Art", "cx", "cy"])


def linked_squares(squares: DataFrame, distance: float) -> DataFrame:
    """``(a, b)``: squares of a species, by their least rows, with sightings at most ``distance`` apart."""
    offsets = F.explode(F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in AROUND)))
    here = squares.select("Art", "cx", "cy", F.col("node").alias("a"), "right", "top", offsets.alias("to"))
    there = squares.select("Art", "cx", "cy", F.col("node").alias("b"), "left", "bottom")
    beside = F.col("to.dx") > 0
    pairs = here.select("Art", (F.col("cx") + F.col("to.dx")).alias("cx"), (F.col("cy") + F.col("to.dy")).alias("cy"), "a",
                        beside.alias("beside"), F.when(beside, F.col("right")).otherwise(F.col("top")).alias("p"))
    pairs = pairs.join(there, ["Art", "cx", "cy"]).select("a", "b", "p", F.when(F.col("beside"), F.col("left")).otherwise(F.col("bottom")).alias("q"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def points(side: pa.ListScalar) -> np.ndarray:
            return np.array([side.values.field(c).to_numpy() for c in ("x", "y")])

        for batch in batches:
            near = [within(points(p), points(q), distance) for p, q in zip(batch.column("p"), batch.column("q"))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.mapInArrow(linked, "a long, b long")


def breeding_sites(clean: DataFrame, distance: float = 500.0) -> DataFrame:
    """One row per site: breeding sightings of a species joined by steps of at most ``distance`` metres.

    ``site_id`` is the least ``export_row`` of the site. Sightings without a readable point are left out.
    """
    if distance <= 0:
        raise ValueError("distance must be positive")
    breeding = clean.where(F.col("Atferd").isin("reproductive", "possiblereproductive") & F.col("Art").isNotNull())
    carried = ["Art", "Atferd", "Observert_dato", "Verdi_M1941"]

    def square(c: str) -> Column:
        return F.floor(F.col(c) / (distance / SQUARES))

    points = checkpointed(readable_points(breeding, carry=carried).withColumn("cx", square("x")).withColumn("cy", square("y")))
    squares = checkpointed(_outermost(points))
    joined = components(checkpointed(linked_squares(squares, distance)))
    site_of = squares.select("Art", "cx", "cy", "node").join(joined, "node", "left").select("Art", "cx", "cy", F.coalesce("component", "node").alias("site_id"))
    value = F.struct(value_rank(F.col("Verdi_M1941")).alias("rank"), F.col("Verdi_M1941").isNull().alias("none"), F.col("Verdi_M1941").alias("value"))
    # Sums per square and year first, so that a large site is small when its rows meet.
    yearly = points.groupBy("Art", "cx", "cy", F.year("Observert_dato").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Atferd") == "reproductive").alias("confirmed"),
        F.sum("x").alias("x"), F.sum("y").alias("y"), F.min(value).alias("value"))
    return yearly.join(site_of, ["Art", "cx", "cy"]).groupBy("site_id", "Art").agg(
        F.min("value").alias("value"), F.sum("n").alias("sightings"), F.sum("confirmed").alias("confirmed"), F.count_distinct("year").alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), (F.sum("x") / F.sum("n")).alias("x"), (F.sum("y") / F.sum("n")).alias("y"),
    ).select("site_id", "Art", F.col("value.value").alias("Verdi_M1941"), "sightings", "confirmed", "years", "first_year", "last_year", "x", "y")
