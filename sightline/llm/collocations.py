"""Frequent phrases whose words belong together, by partitioned mining.

A phrase that is frequent in the whole corpus is frequent in at least one shard, when each shard's
support is lowered in proportion to its share of the text. So each of ``SHARDS`` shards is mined
completely, and of the phrases that are frequent in some shard, those go on whose counts reach the
support over all shards. They are then counted by their words over all texts. Shards are mined length by
length: a phrase is counted only where both phrases that it is made of, one word shorter, went on.

A shard is a share of the input's partitions, so it grows with the corpus and its support does not
sink to a single sighting. What is frequent travels to the tasks as a bit table of fixed size, one
bit per hash. Phrases that share a bit by chance cost a little counting and change no result, for the
last count goes by the phrases themselves.

Defined cases: a null text is empty; a missing language is ``und``; repeated rows count each time;
an empty table has no phrases. Texts are read whole; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import staged, word_hashes
from sightline.sources.tables import read_table

LONGEST = 5
SUPPORT = 100
TOP = 2000
SHARDS = 16
# Bits of the table of frequent phrases, as a power of two.
TABLE_BITS = 27
# Bytes of text that a task counts at once.
HELD = 1 << 21

# Bits of a hash by which phrases are counted before their words are; two that share them are counted together.
_KEPT = np.uint64((1 << 40) - 1)
# A-Z become a-z, every mark or line break that ends a piece becomes a full stop, and a tab a space.
_FOLD = bytes(ord(".") if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def folded(text: bytes | None) -> bytes:
    """A text with its words parted by spaces, and a full stop as a word of its own after each piece."""
    return (text or b"").translate(_FOLD).replace(b".", b" . ") + b" . "


def phrase_hashes(text: bytes, lang: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and end of every word of a folded text, and for each length from 1 the hash of the phrase that begins
    there: 0 where it would leave its piece."""
    starts, ends, own = word_hashes(text)
    own[np.frombuffer(text, np.uint8)[starts] == ord(".")] = 0
    found = [np.where(own > 0, (own ^ np.uint64(xxhash.xxh64_intdigest(lang))) * _MIX, 0)]
    for size in range(1, LONGEST):
        last = np.concatenate([own[size:], np.zeros(min(size, len(own)), np.uint64)])
        mixed = (found[-1] ^ found[-1] >> np.uint64(29)) * _MIX + last
        found.append(np.where((found[-1] > 0) & (last > 0), mixed ^ mixed >> np.uint64(32), 0))
    return starts, ends, found


def _held(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[str, bytes]]:
    """The folded texts of one language at a time, joined up to about ``most`` bytes."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = folded(text.as_py())
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= most:
                yield lang, b"".join(held.pop(lang))
                sizes[lang] = 0
    yield from ((lang, b"".join(texts)) for lang, texts in held.items())


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set; never for 0."""
    at = hashes & np.uint64(8 * len(table) - 1)
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0) & (hashes > 0)


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A bit table of the column ``hash``, put together by Spark in pieces of 4 kB."""
    at = F.col("hash").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    pieces = hashes.groupBy(F.shiftright(at, 15).alias("piece")).agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    table = np.zeros((1 << TABLE_BITS) >> 3, np.uint8)
    for piece, bits in pieces.toLocalIterator():
        table[piece << 12:(piece + 1) << 12] = np.frombuffer(bytes(bits), np.uint8)
    return table


def shard_shares(texts: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(shard, lang, own, whole)``: bytes of text of each language in a shard and in all of them."""
    own = texts.groupBy((F.spark_partition_id() % shards).alias("shard"), "lang").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("own"))
    own = staged(own, "shard-shares")
    return own.join(own.groupBy("lang").agg(F.sum("own").alias("whole")), "lang")


def frequent(texts: DataFrame, size: int, shorter: np.ndarray | None, support: int, shares: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The ``hash`` of every phrase of ``size`` words that reaches its lowered support in some shard and
    ``support`` in all of them together.

    ``shorter`` marks the frequent phrases of one word less.
    """
    most = HELD

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _held(batches, most):
            *_, found = phrase_hashes(text, lang)
            hashes = found[size - 1]
            if shorter is not None:
                known = _marked(shorter, found[size - 2])
                hashes = hashes[known & np.append(known[1:], False)]
            kinds, n = np.unique(hashes[hashes > 0] & _KEPT, return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(kinds.view(np.int64)), pa.array(n)], names=["lang", "hash", "n"])

    rows = texts.mapInArrow(counted, "lang string, hash long, n long").withColumn("shard", F.spark_partition_id() % shards)
    # All counts of a phrase meet in one task, which adds them up by shard and then in all.
    counts = rows.repartition("hash").groupBy("hash", "lang", "shard").agg(F.sum("n").alias("n"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    local = F.coalesce(exact("n") * exact("whole") >= exact("own") * F.lit(support), F.lit(True))
    return (counts.join(F.broadcast(shares), ["shard", "lang"], "left").groupBy("hash")
            .agg(F.sum("n").alias("n"), F.max(local).alias("local")).where((F.col("n") >= support) & F.col("local")).select("hash"))


def phrase_counts(texts: DataFrame, candidates: np.ndarray, support: int) -> DataFrame:
    """``(lang, phrase, size, a)``: the exact count of every marked phrase that occurs ``support`` times or more. The
    row with a null phrase has the number of all words of a language."""
    most = HELD

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _held(batches, most):
            starts, ends, found = phrase_hashes(text, lang)
            phrases, sizes, counts = [None], [0], [np.count_nonzero(found[0])]
            for size, hashes in enumerate(found, 1):
                at = np.flatnonzero(_marked(candidates, hashes))
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                phrases += (b" ".join(text[starts[i]:ends[i + size - 1]].split()) for i in at[first])
                sizes += [size] * len(n)
                counts += n.tolist()
            yield pa.record_batch([pa.array([lang] * len(sizes)), pa.array(phrases, pa.binary()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())],
                                  names=["lang", "phrase", "size", "a"])

    rows = texts.mapInArrow(counted, "lang string, phrase binary, size int, a long")
    total = rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("a").alias("a"))
    return total.where((F.col("a") >= support) | F.col("phrase").isNull())


def scored(counts: DataFrame) -> DataFrame:
    """The phrases of two words or more with ``a, l, r, n`` and ``score``, without those that occur only inside longer ones.

    The score is ``1000 * a * n / (l * r)``, rounded down, at the cut that makes it smallest.
    """
    whole = counts.where("phrase is null").select("lang", F.col("a").alias("n"))
    known = counts.where("phrase is not null")
    words = known.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.concat_ws(" ", F.slice("words", start, length))

    # A longer phrase never occurs more often than one inside it, so one word more is enough to look at.
    inside = words.where("size > 2").select("lang", "a", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    kept = words.join(inside.distinct(), ["lang", "phrase", "a"], "left_anti")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.expr("cast(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(whole, "lang").withColumn("score", score.cast("long"))
    return cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str | Column = "lang", support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: ``(lang, rank, phrase, a, l, r, n, score)``."""
    lang = F.col(lang_col) if isinstance(lang_col, str) else lang_col
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    shares = shard_shares(texts)
    shorter, candidates = None, np.zeros((1 << TABLE_BITS) >> 3, np.uint8)
    for size in range(1, LONGEST + 1):
        shorter = bit_table(frequent(texts, size, shorter, support, shares))
        candidates |= shorter
    counts = staged(phrase_counts(texts, candidates, support), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
