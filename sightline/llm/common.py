"""Helpers shared by the corpus operators: staged tables, connected components, ranks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.session import staging_path

_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C17)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Cuts the lineage, so that later steps neither repeat the work nor depend on the
    executors that did it.
    """
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also where ``use`` mentions it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(node, component)`` per linked
    node, where ``component`` is the smallest node that it can reach.

    Alternating stars: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows, until only stars remain. The number of rounds grows with
    the logarithm of the longest chain; each round is staged in the shared folder.
    """
    links = staged(_downward(edges), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = staged(_downward(small.select("e.*")), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one; loops go."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and two order-free sums over them, which tell whether a round changed any."""
    return tuple(links.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("a", "b").bitwiseAND(F.lit((1 << 31) - 1))),
        F.sum(F.xxhash64("b", "a").bitwiseAND(F.lit((1 << 31) - 1))),
    ).first())


def ranked(df: DataFrame, group: str, order: list[Column | str], name: str) -> DataFrame:
    """Number the rows of each ``group`` gaplessly from 0 in column ``name``.

    A group may hold any share of all rows: its rows are dealt into as many salts as there
    are shuffle partitions, numbered inside each salt, and moved up by the number of rows
    in earlier salts. ``order`` should name a row; it decides the salt and the order in it.
    """
    salts = shuffle_partitions(df.sparkSession)
    dealt = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_salt").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    own = Window.partitionBy(group, "_salt").orderBy(*order)
    return (dealt.withColumn("_own", F.row_number().over(own) - 1)
            .join(offsets, [group, "_salt"])
            .withColumn(name, F.col("_before") + F.col("_own")).drop("_salt", "_before", "_own"))


def bucket_blocks(dealt: DataFrame, buckets: DataFrame, keys: list[str], value: str, block: int) -> DataFrame:
    """The distinct ``value`` members of each bucket as arrays ``members`` of about ``2 * block`` at most.

    ``buckets`` has the number of members as ``n``. A larger bucket is cut into blocks and gives one
    array per pair of blocks, so no task holds it whole and every two members meet in some array.
    """
    blocks = F.ceil(F.col("n") / block)
    return (dealt.join(buckets.select(*keys, "n"), keys)
            .withColumn("own", F.pmod(F.xxhash64(value), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .groupBy(*keys, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .agg(F.collect_set(value).alias("members")).select("members"))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of a text whose words are parted by spaces only.

    The hash is a polynomial in a fixed random number per byte value, worked out for all words at once.
    """
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], codes == 32, [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(lengths.max(), _STEP))
    inside = np.arange(lengths.sum())
    before = np.cumsum(lengths) - lengths
    values = _BYTES[codes[codes != 32]] * powers[inside - np.repeat(before, lengths)]
    return starts, ends, np.add.reduceat(values, before)
