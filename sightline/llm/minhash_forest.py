"""Near-duplicate documents by a forest of MinHash orders.

A text's set of word shingles gives ``TREES`` labels, each of ``LEVELS`` MinHash values side by
side in one long. Sorting the texts by a label puts those next to each other that agree on the
longest prefix. Work goes in two steps:

1. Every text meets its neighbours in each sorted order, and the likeliest of them are compared on
   their full sets. This links most texts of a group at a cost that grows with the number of texts.
2. Regions of an order, texts that share a label's prefix, that still hold texts of different groups
   are searched whole: each text outside a region's main group meets all others of the region. A
   dense region is entered one level deeper than a sparse one.

Links rest on full sets alone; labels only choose what is compared. At the least similarity, a pair
shares a prefix of ``DEPTH`` levels in no tree with a chance of 3 in a million, and of all levels in
none with 7 in 100,000.

Shingles are told apart by 64-bit hashes, and so are whole sets.

Defined cases: a null text or one without words has an empty set and links with nothing; a text with
fewer words than a shingle is one shingle. Texts with equal sets link. Repeated rows and ids stay,
each with its component. An empty table gives an empty result. Long texts are hashed whole; other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import components, staged, word_hashes
from sightline.sources.tables import read_table

SHINGLE = 2
PERCENT = 80
TREES = 24
LEVELS = 5
LEVEL_BITS = 12
DEPTH = 4
# Texts of a region beyond which it is entered a level deeper.
DENSE = 2048
# Shingles of the texts that are compared with each other at once, on either side.
CELL = 1 << 20
# Neighbours of a text whose sets are compared in the first step.
NEAREST = 4
# Shingles whose values are worked out at once.
CHUNK = 2048
# Whole sets handed on at once.
SETS = 200

# A-Z become a-z, white space a space.
_FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, TREES * LEVELS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: bytes | None, shingle: int = SHINGLE) -> np.ndarray:
    """The sorted hashes of a text's distinct word shingles."""
    h = word_hashes((text or b"").translate(_FOLD))[2]
    if not len(h):
        return h
    size = min(shingle, len(h))
    out = h[:len(h) - size + 1] * _MIX
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(29)) ^ h[i:len(h) - size + 1 + i]) * _MIX
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def labels(hashes: np.ndarray) -> np.ndarray:
    """One long per tree: the MinHash values of its levels, the first in the highest bits."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), CHUNK):
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, hashes[i:i + CHUNK]).min(1), out=least)
    values = ((least ^ (least >> np.uint64(31))) * _ODD >> np.uint64(64 - LEVEL_BITS)).reshape(TREES, LEVELS)
    return sum(values[:, i] << np.uint64(LEVEL_BITS * (LEVELS - 1 - i)) for i in range(LEVELS)).astype(np.int64)


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``(id, key, node, size, labels)`` of every row: ``key`` is a hash of its text, ``node`` names its set and
    is null for an empty one."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, found = [], [], []
            for text in batch.column(2):
                hashes = shingle_set(text.as_py(), shingle)
                sizes.append(len(hashes))
                nodes.append(_node(hashes) if len(hashes) else None)
                found.append(labels(hashes) if len(hashes) else None)
            yield pa.record_batch([*batch.columns[:2], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(found, pa.list_(pa.int64()))], names=["id", "key", "node", "size", "labels"])

    return _texts(docs, id_col, text_col).mapInArrow(sketched, "id long, key long, node long, size long, labels array<long>")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))


def _node(hashes: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)


def whole_sets(texts: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(node, hashes)``: the whole set of each text ``(id, key, text)``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, SETS) for i in range(0, batch.num_rows, SETS)):
                sets = [shingle_set(text.as_py(), shingle) for text in part.column(2)]
                yield pa.record_batch([pa.array(map(_node, sets), pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                      names=["node", "hashes"])

    return texts.mapInArrow(hashed, "node long, hashes array<long>")


def neighbours(places: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of texts next to each other in an order ``(tree, label, node)`` that agree on ``DEPTH`` levels.

    Orders are cut into ranges of rows, so equal labels may spread over tasks. A range's first and last
    text also come out, paired with themselves, since their other neighbour lies elsewhere.
    """
    shift = LEVEL_BITS * (LEVELS - DEPTH)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy() >> shift, batch.column(2).to_numpy()])
            ends = rows[2, :1] if last is None else rows[2, :0]
            rows = rows if last is None else np.concatenate([last, rows], 1)
            near = (rows[:2, 1:] == rows[:2, :-1]).all(0)
            last = rows[:, -1:]
            yield pa.record_batch([pa.array(np.concatenate([rows[2, :-1][near], ends])),
                                   pa.array(np.concatenate([rows[2, 1:][near], ends]))], names=["a", "b"])
        if last is not None:
            yield pa.record_batch([pa.array(last[2]), pa.array(last[2])], names=["a", "b"])

    order = ["tree", "label", "node"]
    return places.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(paired, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets ``(node, hashes)`` are at least ``percent`` alike."""
    one, other = (sets.select(F.col("node").alias(n), F.col("hashes").alias(f"of_{n}")) for n in "ab")
    both = pairs.join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _sized(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sizes alone rule out enough likeness."""
    one, other = (sizes.select(F.col("node").alias(n), F.col("size").alias(f"n_{n}")) for n in "ab")
    return pairs.join(one, "a").join(other, "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")


def _depth_key(depth: int) -> Column:
    return F.shiftright("label", LEVEL_BITS * (LEVELS - depth)).alias("prefix")


def region_cells(places: DataFrame) -> DataFrame:
    """``(cell, node, root, outside)``: the texts to compare with each other, of all regions with several groups.

    ``places`` has each text's ``tree``, ``label``, ``node``, ``size`` and its group's ``root``. A region's main group
    needs no comparison with itself; every text ``outside`` it meets all others. Both sides are dealt into shares
    of about ``CELL`` shingles, and each pair of shares is a cell, so no task holds a region whole.
    """
    cells, dense = [], None
    for depth in range(DEPTH, LEVELS + 1):
        here = places.withColumn("prefix", _prefix(depth))
        if dense is not None:
            here = here.withColumn("above", _prefix(depth - 1)).join(dense, ["tree", "above"], "left_semi")
        groups = here.groupBy("tree", "prefix", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
        regions = groups.groupBy("tree", "prefix").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.max_by("root", F.struct("size", "root")).alias("main"),
            F.ceil(F.sum("size") / CELL).alias("shares"), F.ceil((F.sum("size") - F.max("size")) / CELL).alias("outer"))
        regions = staged(regions.where("groups > 1"), "regions")
        dense = regions.where(F.col("n") > DENSE).select("tree", F.col("prefix").alias("above"))
        searched = regions if depth == LEVELS else regions.where(F.col("n") <= DENSE)
        members = here.join(searched.drop("n", "groups"), ["tree", "prefix"])
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        share = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
        everyone = members.select("*", share("shares").alias("i"), each("outer").alias("j"), F.lit(False).alias("outside"))
        outside = members.where("root != main").select("*", each("shares").alias("i"), share("outer").alias("j"), F.lit(True).alias("outside"))
        cells.append(everyone.unionByName(outside).select(F.xxhash64("tree", "prefix", "i", "j").alias("cell"), "node", "root", "outside"))
    return reduce(DataFrame.unionByName, cells)


def _prefix(depth: int) -> Column:
    return F.shiftright("label", LEVEL_BITS * (LEVELS - depth))


def cell_links(nodes: np.ndarray, roots: np.ndarray, outside: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """For each text outside the main group, a link to one text of every other group that holds one like it."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    kinds, places = np.unique(np.concatenate(sets), return_inverse=True)
    links = []
    for at in np.flatnonzero(outside):
        present = np.zeros(len(kinds), np.int64)
        present[places[starts[at]:starts[at] + sizes[at]]] = 1
        shared = np.add.reduceat(present[places], starts)
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[at] - shared)) & (roots != roots[at]))
        links += ((int(nodes[at]), int(nodes[near[k]])) for k in np.unique(roots[near], return_index=True)[1])
    return links


def links_across_groups(cells: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``(a, b)`` between texts of different groups, found cell by cell on whole sets."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*row, hashes.values.to_numpy()) for batch in batches
                for *row, hashes in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4)))
        for _, cell in groupby(rows, itemgetter(0)):
            _, nodes, roots, outside, found = zip(*cell)
            links = cell_links(np.array(nodes), np.array(roots), np.array(outside), found, percent)
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    held = cells.join(sets, "node").select("cell", "node", "root", "outside", "hashes")
    return held.repartition("cell").sortWithinPartitions("cell").mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    percent: int = PERCENT) -> DataFrame:
    """``(id, size, component)`` per row: the size of its shingle set, and the smallest id that can be reached
    over links between sets that are at least ``percent`` alike."""
    rows = staged(sketches(docs, id_col, text_col, shingle), "sketches")
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct("id", "key")).alias("of"), F.first("size").alias("size"), F.first("labels").alias("labels"))
    near = staged(neighbours(distinct.select("node", F.posexplode("labels").alias("tree", "label")))
                  .groupBy("a", "b").agg(F.count(F.lit(1)).alias("trees")), "neighbours")

    # Texts without a neighbour in any order are alone in their regions; only the others go on.
    reached = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = staged(distinct.join(reached, "node", "left_semi").select("node", "of.*", "size", "labels"), "reached-sketches")
    texts, chosen = _texts(docs, id_col, text_col), known.select("id", "key")
    texts = texts.join(chosen, texts["id"].eqNullSafe(chosen["id"]) & (texts["key"] == chosen["key"]), "left_semi")
    sets = staged(whole_sets(texts, shingle).dropDuplicates(["node"]), "whole-sets")

    met = near.where("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "trees")
    met = met.groupBy("p").agg(F.sum("trees").alias("trees")).select("p.*", "trees")
    likeliest = Window.partitionBy("a").orderBy(F.desc("trees"), "b")
    first = met.withColumn("r", F.row_number().over(likeliest)).where(F.col("r") <= NEAREST)
    first = _sized(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), known, percent)
    links = staged(confirmed(first, sets, percent), "near-links")

    groups = components(links).withColumnRenamed("component", "root")
    places = known.join(groups, "node", "left").select("node", "size", F.coalesce("root", "node").alias("root"), F.posexplode("labels").alias("tree", "label"))
    links = links.unionByName(links_across_groups(region_cells(staged(places, "grouped-places")), sets, percent))
    groups = staged(components(links), "groups").withColumnRenamed("component", "root")
    members = rows.join(groups, "node", "left").select("id", "size", F.coalesce("root", "node").alias("root"))
    members = staged(members, "members")
    least = members.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return members.join(least, "root", "left").select("id", "size", F.coalesce("least", "id").alias("component"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the size of its shingle set, the smallest document id of its group, and whether it is
    the one to keep."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
