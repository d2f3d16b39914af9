"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised into ``2^bits`` steps of about equally many rows. A row's cell lies
at one index of the Hilbert curve through all cells; neighbours on the curve are neighbours
in every column. Rows are numbered along the curve and cut into runs of equal length, so each
shard covers a small box of the metadata and a filter on any of the columns skips most shards.

Defined cases: nulls of a metadata column sort first; equal rows and repeated ids keep a place
each; an empty table gives an empty result. Rows of one cell have no order among themselves.
Columns of the rows named ``cell``, ``shard`` or ``slot`` give way to the new ones; all others are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.common import bound, ranked, staged
from sightline.session import with_positions
from sightline.sources.tables import read_table

SHARDS = 16
BITS = 4
# Distinct values of a text column that one task adds up.
BLOCK = 100_000


def _text_bounds(rows: DataFrame, column: str, steps: int) -> list[str | None]:
    """The values of a text column at equal shares of its rows; a frequent one may come several times.

    Distinct values are counted and put in order; no task holds more than ``BLOCK`` of them.
    """
    counts = with_positions(rows.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n")), ["value"])
    counts = counts.withColumn("block", F.floor(F.col("position") / BLOCK))
    blocks = counts.groupBy("block").agg(F.sum("n").alias("rows"))
    total = blocks.agg(F.sum("rows")).first()[0] or 1
    earlier = blocks.select("block", (F.sum("rows").over(Window.orderBy("block")) - F.col("rows")).alias("earlier"))
    upto = F.col("earlier") + F.sum("n").over(Window.partitionBy("block").orderBy("position"))
    shares = F.floor(upto * steps / total) - F.floor((upto - F.col("n")) * steps / total)
    found = counts.join(earlier, "block").select("value", shares.alias("shares")).where("shares > 0").collect()
    return [r["value"] for r in found for _ in range(r["shares"])]


def _steps(rows: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """The step from 0 to ``2^bits - 1`` of each column; its bounds are quantiles over all rows."""
    steps = 1 << bits
    texts = {c: _text_bounds(rows, c, steps) for c in dimensions if isinstance(rows.schema[c].dataType, T.StringType)}
    numbers = {c: F.col(f"`{c}`").cast("double") for c in dimensions if c not in texts}
    shares = [i / steps for i in range(1, steps)]
    bounds = rows.agg(*(F.percentile_approx(n, shares, 10_000) for n in numbers.values())).first() if numbers else []
    passed = {c: [F.col(f"`{c}`") > F.lit(b) if b is not None else F.col(f"`{c}`").isNotNull() for b in found] for c, found in texts.items()}
    passed |= {c: [n > F.lit(b) for b in found or []] for (c, n), found in zip(numbers.items(), bounds)}
    return [sum((F.when(p, 1).otherwise(0) for p in passed[c]), F.lit(0)).cast("long") for c in dimensions]


def hilbert_index(axes: Column, dimensions: int, bits: int) -> Column:
    """The index on the Hilbert curve of the cell whose coordinates are the array ``axes``.

    Undoes the rotations and reflections of the sub-cubes from the largest to the smallest,
    then reads the Gray code of the result bit by bit across the axes.
    """
    turns = F.array(*(F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(dimensions)))

    def turn(x: Column, at: Column) -> Column:
        low = at["q"] - 1
        swap = F.get(x, F.lit(0)).bitwiseXOR(F.get(x, at["i"])).bitwiseAND(low)
        return F.when(F.get(x, at["i"]).bitwiseAND(at["q"]) != 0,
                      F.transform(x, lambda v, j: F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
                      ).otherwise(F.transform(x, lambda v, j: F.when((j == 0) | (j == at["i"]), v.bitwiseXOR(swap)).otherwise(v)))

    def gray(x: Column) -> Column:
        """Every axis takes in the ones before it."""
        return F.transform(x, lambda _, j: F.aggregate(F.slice(x, F.lit(1), j + 1), F.lit(0).cast("long"),
                                                       lambda a, v: a.bitwiseXOR(v)))

    def flipped(x: Column) -> Column:
        """All axes take in the parity of the last one's bits above each bit."""
        last = F.get(x, F.lit(dimensions - 1))
        flips = F.aggregate(F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1))), F.lit(0).cast("long"),
                            lambda a, q: F.when(last.bitwiseAND(q) != 0, a.bitwiseXOR(q - 1)).otherwise(a))
        return bound(flips, lambda f: F.transform(x, lambda v: v.bitwiseXOR(f)))

    places = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(b).alias("b"))
                       for b in range(bits - 1, -1, -1) for i in range(dimensions)))
    turned = bound(F.aggregate(turns, axes, turn), gray)
    return bound(bound(turned, flipped), lambda x: F.aggregate(
        places, F.lit(0).cast("long"), lambda a, p: a * 2 + F.getbit(F.get(x, p["i"]), p["b"])))


def hilbert_shards(rows: DataFrame, dimensions: list[str], order: list[str], shards: int = SHARDS,
                   bits: int = BITS) -> DataFrame:
    """``rows`` with the ``cell`` on the curve, the ``shard`` from 0 and the ``slot`` in it.

    Shards differ by one row at most. ``order`` names columns that tell rows apart.
    """
    steps = _steps(rows, dimensions, bits)
    # The rows travel as one column, so that their own column names can't clash with those used here.
    packed = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    placed = staged(rows.select(packed, hilbert_index(F.array(*steps), len(dimensions), bits).alias("cell")), "cells")
    # At most 2^(bits * dimensions) cells, whatever the number of rows.
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    total = F.lit(placed.count())
    position = F.col("_start") + F.col("_rank")
    shard = F.floor(((position + 1) * shards - 1) / total)
    kept = (F.col("row")[c].alias(c) for c in rows.columns if c not in ("cell", "shard", "slot"))
    return (ranked(placed, "cell", [F.col("row")[c] for c in order], "_rank").join(F.broadcast(cells), "cell")
            .withColumn("shard", shard.cast("int"))
            .select(*kept, "cell", "shard", (position - F.floor(F.col("shard") * total / shards)).alias("slot")))


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write every shard as a folder ``shard=N`` of Parquet files in slot order."""
    shards = sharded.select(F.max("shard")).first()[0]
    (sharded.repartitionByRange(((shards or 0) + 1) * files_per_shard, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards along source, language and length."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    found = hilbert_shards(docs, ["source", "lang", "size"], ["doc_id", "text_crc32"])
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "cell")
