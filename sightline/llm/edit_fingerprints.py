"""Document fingerprints that keep edit distance, by a randomised embedding of texts.

A walk reads a text character by character; shared random bits decide, from the character and
the step, whether it moves on or reads the same character again. The characters it reads form a
longer string in which texts of a small edit distance differ in few places, since walks that an
edit has driven apart meet again. The fingerprint samples that string at shared random steps.
Steps are sampled consistently: each slot keeps the step of the least random priority among those
the walk took, so texts of different lengths still mostly sample the same steps.

Similar texts are found by bands: each compares a few slots drawn at random, and texts that agree
in one band are verified over all slots.

Defined cases: null and empty texts have a fingerprint of zeros and are alike; equal texts have
equal fingerprints; repeated rows are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import bucket_blocks, components, shuffle_partitions, staged
from sightline.sources.tables import read_table

SEED = 7
SLOTS = 128
LETTERS = 128  # characters are told apart by their code modulo this number
PERIOD = 1 << 12  # steps after which the random bits repeat
# Characters walked at once, which bounds a task's memory; a longer text is walked by itself.
AT_ONCE = 4_000_000
BANDS, BAND_SLOTS = 24, 8
# Fingerprints of one band's bucket that are compared at once.
BLOCK = 1024


@lru_cache(1)
def walk_table() -> np.ndarray:
    """Steps until the walk moves on, by letter and step: one more than the zeros before the next one."""
    bits = np.random.default_rng(SEED).random((LETTERS, PERIOD)) < 0.5
    bits[:, -1] = True
    steps = np.zeros((LETTERS, PERIOD), np.uint8)
    wait = np.zeros(LETTERS, np.int64)
    for t in range(PERIOD - 1, -1, -1):
        wait = np.where(bits[:, t], 1, wait + 1)
        steps[:, t] = wait
    return steps.ravel()


@lru_cache(1)
def sample_steps() -> list[np.ndarray]:
    """For each slot, the steps that have a lower priority than every step before them.

    The last of them below a walk's length is the slot's sample. The gap after a step of priority
    ``p`` is geometric with success ``p``, which gives the same law as a priority for every step.
    """
    random = np.random.default_rng(SEED + 1)
    slots = []
    for _ in range(SLOTS):
        at, priority, steps = 0, random.random(), [0]
        while at < 1 << 40:
            at += int(min(random.geometric(max(priority, 1e-13)), 1 << 41))
            priority *= random.random()
            steps.append(at)
        slots.append(np.array(steps))
    return slots


def _walked(texts: list[str]) -> list[str]:
    table, slots = walk_table(), sample_steps()
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    codes = [np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), "<u4") for i in order]
    lengths = np.array([c.size for c in codes])
    letters = (np.concatenate(codes) % LETTERS).astype(np.int64) * PERIOD
    starts = np.cumsum(lengths) - lengths
    now, ends = np.zeros(len(texts), np.int64), np.empty(letters.size, np.int32)
    active = len(texts)
    for i in range(int(lengths[0])):
        while lengths[active - 1] <= i:
            active -= 1
        at, t = starts[:active] + i, now[:active]
        t += table[letters[at] + (t & (PERIOD - 1))]
        ends[at] = t
    found = [""] * len(texts)
    for i, code, start, steps in zip(order, codes, starts, now):
        if code.size:
            sampled = np.array([s[np.searchsorted(s, steps) - 1] for s in slots])
            read = code[np.searchsorted(ends[start:start + code.size], sampled, "right")]
            mixed = (read.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (sampled.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
            nibbles = (mixed * np.uint64(0x165667B19E3779F9)) >> np.uint64(60)
            found[i] = "".join(map("0123456789abcdef".__getitem__, nibbles.tolist()))
        else:
            found[i] = "0" * SLOTS
    return found


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text, one hexadecimal digit per slot."""
    found, part, size = [], [], 0
    for text in texts:
        if part and size + len(text) > AT_ONCE:
            found += _walked(part)
            part, size = [], 0
        part.append(text)
        size += len(text)
    return found + (_walked(part) if part else [])


def likeness(a: str, b: str) -> float:
    """The share of slots in which two fingerprints agree, less what chance gives; from 0 to 1."""
    same = sum(map(str.__eq__, a, b)) / SLOTS
    return max(0.0, (same - 1 / 16) / (1 - 1 / 16))


def band_slots() -> list[list[int]]:
    """The slots that each band compares."""
    random = np.random.default_rng(SEED + 2)
    return [sorted(random.choice(SLOTS, BAND_SLOTS, replace=False).tolist()) for _ in range(BANDS)]


def _links(prints: list[str], least: float) -> list[tuple[str, str]]:
    """Links that connect what the pairs of at least that likeness connect."""
    digits = np.frombuffer("".join(prints).encode(), np.uint8).reshape(-1, SLOTS)
    needed = (least * (1 - 1 / 16) + 1 / 16) * SLOTS - 1e-9
    rest, links = np.arange(len(prints)), []
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            at = reached.pop()
            near = (digits[rest] == digits[at]).sum(1) >= needed
            links += [(prints[at], prints[i]) for i in rest[near]]
            reached.extend(rest[near])
            rest = rest[~near]
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``(id, component)`` of every document: the smallest id that can be reached over pairs of texts
    whose fingerprints have at least that likeness. Pairs at the limit share a band 99 times in 100."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints([t or "" for t in batch.column(1).to_pylist()])
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], names=["id", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for members in batch.column(0) for link in _links(members.as_py(), least)]
            yield pa.record_batch([pa.array([link[i] for link in links], pa.string()) for i in (0, 1)], names=["a", "b"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = staged(rows.mapInArrow(printed, "id long, print string"), "edit-fingerprints")
    distinct = staged(prints.groupBy("print").agg(F.min("id").alias("least")), "distinct-edit-fingerprints")
    bands = [F.struct(F.lit(i).alias("band"), F.concat(*(F.substring("print", s + 1, 1) for s in slots)).alias("key"))
             for i, slots in enumerate(band_slots())]
    dealt = distinct.select("print", F.explode(F.array(*bands)).alias("b")).select("print", "b.band", "b.key")
    buckets = dealt.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    links = bucket_blocks(dealt, buckets, ["band", "key"], "print", BLOCK).mapInArrow(linked, "a string, b string")
    members = distinct.join(components(links).withColumnRenamed("node", "print"), "print", "left").withColumn(
        "group", F.coalesce("component", "print")).select("print", "group", "least")
    smallest = members.groupBy("group").agg(F.min("least").alias("component"))
    answer = staged(members.join(smallest, "group").select("print", "component"), "edit-fingerprint-components")
    return prints.join(answer, "print").select("id", "component")


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as ``(block, after, id, text)``, dealt so that in the order of ``block, after, id
    descending, text`` every row that isn't ``after`` is followed by the next document.

    Ids are cut into ranges of about equal size. The largest id of each range also goes, as
    ``after``, to the range above it, and the largest of all to the lowest range.
    """
    spark = docs.sparkSession
    count = 4 * shuffle_partitions(spark)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("id", [i / count for i in range(1, count)], 10 * count)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def block(ids):
        return ids.__class__(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    blocks = rows.select("id", block("id").alias("block"))
    # One row per range, of which there are a few for each partition.
    heads = blocks.groupBy("block").agg(F.max("id").alias("id"))
    above = Window.orderBy("block")
    heads = heads.select("id", F.coalesce(F.lead("block").over(above), F.min("block").over(Window.partitionBy())).alias("also"))
    placed = rows.withColumn("block", block("id")).join(F.broadcast(heads), "id", "left")
    own, again = F.struct(F.col("block"), F.lit(False).alias("after")), F.struct(F.col("also").alias("block"), F.lit(True).alias("after"))
    places = F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, again))
    return (placed.select(F.explode(places).alias("place"), "id", "text").select("place.block", "place.after", "id", "text")
            .repartition("block").sortWithinPartitions("block", "after", F.desc("id"), "text"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's fingerprint beside that of an edit of it: the last third of its characters
    replaced by the first as many of the next document in descending order of ids."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row of the batch before, whose next document is still to come
        for batch in batches:
            rows = held + list(zip(*(batch.column(i).to_pylist() for i in range(4))))
            held = rows[-1:]
            pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
            texts = [r[3] for r in rows]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in pairs]
            prints, changed = fingerprints(texts), fingerprints(edited)
            yield pa.record_batch([
                pa.array([rows[i][2] for i in pairs], pa.int64()), pa.array([len(texts[i]) for i in pairs], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                pa.array([prints[i] for i in pairs], pa.string()), pa.array(changed, pa.string()),
                pa.array([likeness(prints[i], e) for i, e in zip(pairs, changed)], pa.float64()),
                pa.array([likeness(prints[i], prints[i + 1]) for i in pairs], pa.float64())], names=NAMES)

    found = with_next(docs, id_col, text_col).mapInArrow(
        compared, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("id", F.nullif("id", F.lit(-(1 << 63)))).withColumnRenamed("id", id_col)


NAMES = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def document_edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edits."""
    return edited_fingerprints(read_table(spark, sf_dir, "documents"))
