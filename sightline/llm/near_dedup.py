"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word shingles. Two
fingerprints link when at most ``radius`` bits differ. The hash tables are built so that
every such pair shares a bucket of at least one table: bit ``i`` belongs to table ``v`` when
the vectors ``i mod 2^(radius+1)`` and ``v`` have an odd inner product over GF(2). The
vectors of ``radius`` differing bits cannot span all ``radius+1`` dimensions, so some ``v``
is orthogonal to them all, and its table looks at none of those bits.

Defined cases: a null text counts as empty; a text without words has fingerprint zero and
links like any other; a text with fewer words than a shingle is one shingle. Repeated rows
and repeated ids stay, each with its component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import bucket_blocks, components, staged
from sightline.sources.tables import read_table

BITS = 64
SEED = 42
# Fingerprints of one bucket that are compared at once; larger buckets are compared block by block.
BLOCK = 2048
# Shingles hashed before their bits are added up, which bounds the memory for long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of one UTF-8 text as an unsigned 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = iter([b" ".join(words)])
    else:
        parts = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle))))
    hashes = map(xxhash.xxh64_intdigest, parts, repeat(SEED))
    total, ones = 0, np.zeros(BITS, np.int64)
    while (h := np.fromiter(islice(hashes, CHUNK), np.uint64)).size:
        total += h.size
        ones += np.unpackbits(h.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > total))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, key, fp)`` of every row: its id, a hash of its text, and the fingerprint as a signed long."""
    kept = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.record_batch([*batch.columns[:2], pa.array(fps.view(np.int64))], names=["id", "key", "fp"])

    return kept.mapInArrow(hashed, "id long, key long, fp long")


def covering_masks(radius: int) -> list[int]:
    """The bit masks of the hash tables, ``2^(radius+1) - 1`` of them, as signed longs."""
    masks = (sum(1 << i for i in range(BITS) if ((i % (2 << radius)) & v).bit_count() % 2) for v in range(1, 2 << radius))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs within ``radius`` connect; fewer than there are values."""
    left, right, rest = [], [], values
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            near = np.bitwise_count((rest ^ (at := reached.pop())).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                left.append(np.full(found.size, at))
                right.append(found)
                reached.extend(found)
                rest = rest[~near]
    none = [np.empty(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def fingerprint_links(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``fp``, enough to connect every pair
    that differs in at most ``radius`` bits.

    A bucket of two is settled by its smallest and largest member. Larger ones are listed in
    arrays of bounded length; a bucket beyond ``BLOCK`` members is cut into blocks, and each
    pair of blocks is compared by itself, so that no task holds the bucket and no pair is left out.
    """
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k"))
                                 for i, m in enumerate(covering_masks(radius)))))
    dealt = fps.select("fp", tables.alias("e")).select("fp", "e.t", "e.k")
    buckets = dealt.groupBy("t", "k").agg(
        F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1")
    buckets = staged(buckets, "buckets")
    pairs = buckets.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b")
    cells = bucket_blocks(dealt, buckets.where("n > 2"), ["t", "k"], "fp", BLOCK)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_spanning_links(x.values.to_numpy(), radius) for x in batch.column(0)]
            a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return pairs.unionByName(cells.mapInArrow(linked, "a long, b long"))


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """``(fp, group, component, n)`` of every distinct fingerprint: the smallest fingerprint and the
    smallest id that can be reached over links, and the rows of that whole group."""
    distinct = staged(prints.groupBy("fp").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("rows")), "distinct-fingerprints")
    groups = staged(components(fingerprint_links(distinct.select("fp"), radius)), "groups")
    members = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "group", F.coalesce("component", "fp")).select("fp", "group", "least", "rows")
    whole = members.groupBy("group").agg(F.min("least").alias("component"), F.sum("rows").alias("n"))
    # A written table, so that a join with it may split a fingerprint that many rows share.
    return staged(members.join(whole, "group").select("fp", "group", "component", "n"), "fingerprint-components")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row ``(id, fp, component)`` per document; ``component`` is the smallest id that can be
    reached over links between fingerprints."""
    prints = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    return prints.join(_grouped(prints, radius), "fp").select("id", "fp", "component")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                      radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Among rows that share this id, or in a group without ids, the smallest hash of the text decides.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    members = staged(prints.join(_grouped(prints, radius).where("n > 1"), "fp").select("id", "key", "group", "component"), "group-members")
    first = members.where("id <=> component").groupBy("group").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    first = staged(first, "first-members")
    # A table of its own, so that Spark knows its size and moves the texts only if it is large.
    later = staged(members.join(first, "group").where("not (id <=> component) or key != first").select("id", "key"), "later-members")
    same = docs[id_col].cast("long").eqNullSafe(later["id"]) & (F.xxhash64(docs[text_col]) == later["key"])
    kept = docs.join(later, same, "left_anti")
    # Rows are unique as a rule; only where ids repeat within a group do equal rows need a pass of their own.
    return kept.dropDuplicates([id_col, text_col]) if first.where("n > 1").head(1) else kept


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
