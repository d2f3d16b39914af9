"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of the words at fixed positions of a window; the other positions are
ignored. Of any two positions some mask ignores both, so up to two substitutions within a window
leave one seed whole; no stretch that counts as leaked has more. Seeds of all windows of the documents are joined with those of the benchmark.
A hit fixes how the two texts line up; there their words are compared one by one, and the
passage counts as leaked when a stretch of ``STRETCH`` words agrees in four of five. All this
happens where a document is read, so its text is never shuffled; a benchmark too large to send
to every executor is taken in blocks. Long texts are taken in parts, and a hit carries no more of
a part than it is compared with, so memory doesn't grow with the length of a text times its hits.

Defined cases: words are runs of letters and digits, lower-cased. Null and empty texts
match nothing. Items shorter than a window are found by a hash of all their words, so
only whole; items of under five words match only texts that say nothing else. Repeated documents
are each reported once per item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import bound, staged
from sightline.sources.tables import read_table

MASKS = ((0, 1, 2, 6, 8), (0, 1, 2, 7, 9), (0, 3, 4, 5, 9), (1, 2, 3, 4, 5), (3, 6, 7, 8, 9), (4, 5, 6, 7, 8))
SPAN = 10
STRETCH = 13
# Items with fewer words are too common to count as a passage; they only match a text that says nothing else.
SHORTEST = 5
SIMILARITY = 0.8
# Benchmark seeds sent to every executor at once; a larger benchmark takes one pass per so many.
BROADCAST_SEEDS = 1_000_000
# Words of a text that are searched at once, beside those that the longest item may take up after them.
PART_WORDS = 500


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def hashed(some: Column) -> Column:
    """The hashes of words."""
    return F.transform(some, lambda w: F.xxhash64(w))


def parts(texts: DataFrame, longest: int) -> DataFrame:
    """``(doc, begin, h)``: every ``text`` in parts, with the place of a part's first word and its word hashes.

    Parts overlap by ``longest`` words, so any run of that many lies whole in one of them, and only
    a text that is one part has a part that short.
    """
    step = max(PART_WORDS, longest)

    def cut(all_words: Column) -> Column:
        begins = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(all_words) - longest - 1), F.lit(step))
        return F.transform(begins, lambda at: F.struct(at.alias("begin"), F.slice(all_words, at + 1, step + longest).alias("words")))

    found = texts.select("doc", F.explode(bound(words(F.col("text")), cut)).alias("part"))
    return found.select("doc", "part.begin", hashed(F.col("part.words")).alias("h"))


def seeds(texts: DataFrame) -> DataFrame:
    """``texts`` once for every window and mask of the word hashes ``h``, with the place ``at`` of the
    window and its ``seed``."""
    windows = texts.where(F.size("h") >= SPAN).select("*", F.explode(F.sequence(F.lit(0), F.size("h") - SPAN)).alias("at"))
    masked = [F.xxhash64(F.lit(i), *(F.get("h", F.col("at") + p) for p in mask)) for i, mask in enumerate(MASKS)]
    return windows.select("*", F.explode(F.array(*masked)).alias("seed"))


def whole_seeds(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``texts`` once for every run of as many words as one of ``lengths``, with its place ``at`` and the
    ``seed`` of all its words. Runs shorter than ``SHORTEST`` must be the whole text."""

    def runs(n: int) -> Column:
        most = F.size("h") if n >= SHORTEST else F.when(F.size("h") == n, F.lit(n)).otherwise(F.lit(0))
        places = F.filter(F.sequence(F.lit(0), F.size("h")), lambda at: at + n <= most)
        return F.transform(places, lambda at: F.struct(at.alias("at"), F.xxhash64(F.lit(n), F.slice("h", at + 1, n)).alias("seed")))

    found = texts.where(F.col("h").isNotNull()).select("*", F.explode(F.flatten(F.array(*map(runs, lengths)))).alias("run"))
    return found.select(*texts.columns, "run.at", "run.seed")


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
          text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item whose passage it holds: where the item would begin in
    the document (``doc_word``), its words, how many agree, and the best stretch's agreement."""
    items = benchmark.where(F.col(text_col).rlike(r"[\p{L}\p{N}]")).select(F.col(item_col).alias("item"), hashed(words(F.col(text_col))).alias("h"))
    # Each item's words are stored once; its seeds refer to them by a key.
    items = staged(items.distinct().withColumn("passage", F.xxhash64("item", "h")), "benchmark-items")
    short = items.where(F.size("h") < SPAN)
    lengths = [r[0] for r in short.select(F.size("h")).distinct().collect()]
    item_words = F.size("h").alias("item_words")
    whole = short.select("passage", item_words, F.lit(0).alias("item_at"), F.xxhash64(F.size("h"), "h").alias("seed"))
    known = staged(seeds(items).select("passage", item_words, F.col("at").alias("item_at"), "seed").unionByName(whole), "benchmark-seeds")
    longest = items.agg(F.max(F.size("h"))).first()[0] or 0
    texts = parts(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), longest)
    places = seeds(texts).unionByName(whole_seeds(texts, lengths)) if lengths else seeds(texts)
    blocks = max(1, -(-known.count() // BROADCAST_SEEDS))
    found = []
    for block in range(blocks):
        own = F.pmod("passage", F.lit(blocks)) == block
        hits = places.join(F.broadcast(known.where(own)), "seed")
        # Where the item would begin in the part; before its first word if negative.
        start = F.col("at") - F.col("item_at")
        lined_up = hits.select("doc", "passage", "item_words", (F.col("begin") + start).alias("doc_word"), F.least(start, F.lit(0)).alias("shift"),
                               F.slice("h", F.greatest(start, F.lit(0)) + 1, F.col("item_words")).alias("own"))
        both = lined_up.join(F.broadcast(items.where(own).withColumnRenamed("h", "b")), "passage")
        found.append(both.select("doc", "item", "doc_word", "item_words", _agreement().alias("same")))
    compared = reduce(DataFrame.unionByName, found).select("doc", "item", F.struct(
        _total(F.col("same")).alias("agreeing_words"), bound(F.col("same"), _best_stretch).alias("similarity"),
        "doc_word", "item_words").alias("found")).where(F.col("found.similarity") >= SIMILARITY)
    return (compared.groupBy("doc", "item").agg(F.max("found").alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.doc_word", "best.item_words",
                    "best.agreeing_words", "best.similarity"))


def _agreement() -> Column:
    """For each word of the item ``b``, 1 if the document's ``own`` words have it at the same place, else 0."""
    return F.transform("b", lambda x, i: F.when(F.get("own", i + F.col("shift")) == x, 1).otherwise(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda s, x: s + x)


def _best_stretch(same: Column) -> Column:
    """The largest share of agreeing words in any stretch."""
    length = F.least(F.lit(STRETCH), F.size(same))
    starts = F.sequence(F.lit(1), F.size(same) - length + 1)
    return F.array_max(F.transform(starts, lambda i: _total(F.slice(same, i, length)))) / length


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
