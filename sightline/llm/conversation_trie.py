"""A prefix trie of conversations, from whole sequences of turns.

Conversations often begin alike: a shared system prompt, a common first question, a branch of the
same session. Identical conversations first collapse into one weighted sequence with the list of
those that end there; sequences that go on in a longer one are told from the leaves by an
anti-join; then the weighted prefixes of the sequences that are left add up to the nodes.

A prefix is named by 128 bits: the XOR of one hash per turn, which covers role, text and place.
XOR needs no order of work, so a conversation of any length is cut into blocks and no task has
to hold it. What a node saves in its subtree is found without visiting all its descendants: each
node counts for one leaf below it, and is added up backwards along that leaf's sequence.

Defined cases: null roles and texts count as empty; turns without a number come first, and turns
with the same number stand by role, then text; repeated rows are turns of their own; rows without
a conversation id belong to none and are left out; an empty table has no nodes. Other columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import staged
from sightline.sources.tables import read_table

# Turns of one conversation that a task adds up at once.
BLOCK = 4096
# Conversations of one group share the first turns of the group's first one.
GROUP = 20
KEY = ["k1", "k2"]
_PARTITION_SHIFT = 33


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv, at, t1, t2, words)`` per turn: its place from 1, two hashes of role and text, and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = (conversations.where("conv_id is not null")
             .select(F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), text.alias("text"))
             .orderBy("conv", F.asc_nulls_first("turn"), "role", "text"))
    rows = staged(turns.select(
        "conv", F.xxhash64("role", "text").alias("t1"), F.xxhash64("text", F.lit(1), "role").alias("t2"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.monotonically_increasing_id().alias("row")), "turns").withColumn("part", F.shiftright("row", _PARTITION_SHIFT))
    # A long conversation may lie in several partitions of the sorted table, each with its rows in a run.
    runs = rows.groupBy("conv", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return rows.join(runs, ["conv", "part"]).select(
        "conv", (F.col("row") - F.col("first") + F.col("before") + 1).alias("at"), "t1", "t2", "words")


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """``turns`` of conversations whose shared first turns were stored only once.

    The first h turns of conversation c are those of the first conversation of its group of ``GROUP``
    ids, where h is ``crc32(c) % 4``; its own turns follow from the one after its first h. A
    conversation that is left without turns stays as one row at place 0.
    """
    shared = (F.crc32(F.col("conv").cast("string")) % 4).alias("shared")
    ids = turns.groupBy("conv").agg(F.count(F.lit(1)).alias("own")).select("*", shared, (F.col("conv") - F.col("conv") % GROUP).alias("base"))
    lengths = ids.select(F.col("conv").alias("base"), F.col("own").alias("there"))
    plan = staged(ids.join(lengths, "base", "left").withColumn("taken", F.least("shared", F.coalesce("there", F.lit(0)))), "openings")
    content = ["t1", "t2", "words"]
    opening = (turns.where("at <= 3").withColumnRenamed("conv", "base")
               .join(plan.select("conv", "base", "taken"), "base").where("at <= taken").select("conv", "at", *content))
    rest = (turns.join(plan.select("conv", "shared", "taken"), "conv").where("at > shared")
            .select("conv", (F.col("at") - F.col("shared") + F.col("taken")).alias("at"), *content))
    bare = plan.where("taken = 0 and own <= shared").select("conv", F.lit(0).cast("long").alias("at"), *(F.lit(0).cast("long").alias(c) for c in content))
    return opening.unionByName(rest).unionByName(bare)


def running(rows: DataFrame, totals: dict) -> DataFrame:
    """``rows`` with running totals by place ``at`` within each ``conv``: ``totals`` maps a new column's name
    to an aggregate function, its combination of two results, and the column to add up."""
    cut = rows.withColumn("block", F.floor(F.col("at") / BLOCK))
    upto = Window.partitionBy("conv", "block").orderBy("at")
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy("conv", "block").agg(*(add(c).alias(f"_{name}") for name, (add, _, c) in totals.items()))
    blocks = blocks.select("conv", "block", *(F.coalesce(add(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}")
                                              for name, (add, _, _) in totals.items()))
    inner = cut.select("*", *(add(c).over(upto).alias(name) for name, (add, _, c) in totals.items()))
    return inner.join(blocks, ["conv", "block"]).select(
        *rows.columns, *(both(F.col(name), F.col(f"_{name}")).alias(name) for name, (_, both, _) in totals.items()))


def ends_digest(ends: DataFrame) -> DataFrame:
    """``(k1, k2, ends_sha256)``: the hash of the ids ``conv`` that end at each key, in ascending order and
    joined by commas. The ids stream through the hash, so a list of any length takes no memory."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []

        def flush() -> pa.RecordBatch:
            rows = pa.record_batch(list(map(pa.array, zip(*done))), names=[*KEY, "ends_sha256"])
            done.clear()
            return rows

        for batch in batches:
            for *now, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if now == key:
                    state.update(b",%d" % conv)
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = now, hashlib.sha256(b"%d" % conv)
            if len(done) >= 10_000:
                yield flush()
        if key:
            done.append((*key, state.hexdigest()))
            yield flush()

    rows = ends.select(*KEY, "conv").repartition(*KEY).sortWithinPartitions(*KEY, "conv")
    return rows.mapInArrow(hashed, "k1 long, k2 long, ends_sha256 string")


def trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie over ``(conv, at, t1, t2, words)``, one per distinct prefix of turns.

    A node has its smallest member ``conv_id``, its ``depth``, its parent's ``parent_conv_id``, its members
    ``n_convs``, children and leaves, the ``saved_tokens`` of its subtree (words that need not be stored
    again), and ``ends_sha256`` over the members that end there.
    """
    hashes = {k: F.when(F.col("at") > 0, F.xxhash64(t, "at")).otherwise(0) for k, t in zip(("h1", "h2"), ("t1", "t2"))}
    places = staged(running(turns.withColumns(hashes).drop("t1", "t2"), {
        k: (F.bit_xor, lambda a, b: a.bitwiseXOR(b), h) for k, h in zip(KEY, hashes)}), "prefixes")

    # One weighted sequence for identical conversations, under its smallest id.
    last = places.groupBy("conv").agg(F.max_by(F.struct(*KEY), "at").alias("end"), F.max("at").alias("length"))
    last = staged(last.select("conv", "end.*", "length"), "whole-sequences")
    sequences = last.groupBy(*KEY).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("weight"), F.first("length").alias("length"))
    kept = places.join(sequences.select("conv", "weight", "length"), "conv")
    inner = kept.where("at > 0 and at < length").select(*KEY).distinct()
    leaves = sequences.join(inner, KEY, "left_anti").where("length > 0").select("conv", F.lit(1).alias("leaf"))
    columns = ["conv", "at", *KEY, "words", "weight"]
    weighted = staged(kept.where("at > 0").withColumns({"p1": F.col("k1").bitwiseXOR(F.col("h1")), "p2": F.col("k2").bitwiseXOR(F.col("h2"))})
                      .join(leaves, "conv", "left").select(*columns, "p1", "p2", F.coalesce("leaf", F.lit(0)).alias("leaf")), "weighted-prefixes")

    nodes = staged(weighted.groupBy(*KEY).agg(
        F.min("conv").alias("conv_id"), F.first("at").alias("depth"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.first("words").alias("words"),
        F.min(F.when(F.col("leaf") == 1, F.col("conv"))).alias("counted_by")), "nodes")

    # Each node counts for its first leaf; what lies at or below a place is the whole sequence less what lies above.
    own = F.when(F.col("counted_by") == F.col("conv"), (F.col("n_convs") - 1) * F.col("words")).otherwise(0)
    along = (weighted.where("leaf = 1").select("conv", "at", *KEY)
             .join(nodes.select(*KEY, "counted_by", "n_convs", "words"), KEY).select("conv", "at", *KEY, own.alias("own")))
    along = staged(along, "savings")
    upto = running(along, {"upto": (F.sum, lambda a, b: a + b, "own")})
    whole = along.groupBy("conv").agg(F.sum("own").alias("whole"))
    saved = upto.join(whole, "conv").groupBy(*KEY).agg(F.sum(F.col("whole") - F.col("upto") + F.col("own")).alias("saved_tokens"))

    top = last.agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    below = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"))
    leaf_count = leaves.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("n_leaves"))
    root = (top.join(below).join(leaf_count).join(along.agg(F.coalesce(F.sum("own"), F.lit(0)).alias("saved_tokens")))
            .select(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"), "conv_id", F.lit(0).cast("long").alias("depth"),
                    F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"))
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        root.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id")))
    children = nodes.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    inner_nodes = (nodes.join(parents, ["p1", "p2"]).join(children, KEY, "left").join(saved, KEY)
                   .select(*KEY, "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                           "n_leaves", "saved_tokens"))
    no_ends = F.lit(hashlib.sha256().hexdigest())
    return (inner_nodes.unionByName(root).join(ends_digest(last), KEY, "left").drop(*KEY)
            .withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends)))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie over all conversations, with their shared first turns put back."""
    return trie(with_shared_openings(ordered_turns(read_table(spark, sf_dir, "conversations"))))
