"""Scores of texts under a class-based bigram language model, beside a unigram baseline.

Words fall into classes by exchange clustering: each word in turn moves to the class that
raises the likelihood of the class bigrams most. The most frequent words are exchanged against
each other until none moves; every other frequent word then joins the class that its neighbours
predict best. Words beyond the ``FREQUENT`` most frequent form the class of rare words. The
probability of a word is that of its class after the previous word's class, times its share of
the class; both are smoothed.

The number of frequent words is fixed, so their tables fit every task. Rare words, of which
there are more in a larger corpus, are looked up by a join, so counts are exact for all words.

Defined cases: a null or empty text is one token, its end. Repeated rows are scored each. With
nothing to learn from, every word has the probability of an unknown one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.common import staged
from sightline.sources.tables import read_table

# White space never occurs in a word, so a line break can stand for the end of a text.
END = b"\n"
FREQUENT = 1 << 16
EXCHANGED = 512
CLASSES = 24
SWEEPS = 12
# Distinct words that a task counts before it hands them on.
HELD = 150_000
# Unseen events count as half a sighting; a class's own frequency weighs as much as this many transitions.
SMOOTHING = 0.5
BACKOFF = 20.0
# Documents turned into numbers at once.
ROWS = 250


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased, and its end."""
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows of the binary column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.record_batch([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for text in batch.column("text"):
                held.update(split_words(text.as_py()))
                if len(held) >= HELD:
                    yield flush()
        yield flush()

    return texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def numbered(texts: DataFrame, frequent: list[bytes]) -> DataFrame:
    """``texts`` with the text as ``ids``, the number of each frequent word from 1 or else 0, and the
    ``rare`` words in their order."""
    schema = texts.drop("text").schema.add("ids", T.ArrayType(T.IntegerType())).add("rare", T.ArrayType(T.BinaryType()))

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = dict(zip(frequent, range(1, len(frequent) + 1))).get
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids, rare = [], []
                for text in part.column("text"):
                    words = split_words(text.as_py())
                    ids.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
                    rare.append([words[i] for i in np.flatnonzero(ids[-1] == 0)])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch(
                    [*(c for n, c in zip(part.schema.names, part.columns) if n != "text"),
                     pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(rare, pa.list_(pa.binary()))], names=schema.names)

    return texts.mapInArrow(turned, schema)


def _bigrams(ids: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of a list array, the token before it (``end`` at a text's start), and the starts."""
    starts = ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()
    words = ids.flatten().to_numpy()
    before = np.roll(words, 1)
    before[starts] = end
    return before, words, starts


def pair_counts(ids: DataFrame, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How often a word of group ``left[w]`` stands before one of group ``right[w]``, as a matrix.

    ``left`` and ``right`` give a group for every frequent word's number; the matrix has a fixed size.
    """
    shape = int(left.max()) + 1, int(right.max()) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            if batch.num_rows:
                before, words, _ = _bigrams(batch.column(0), end)
                total += np.bincount(left[before].astype(np.int64) * shape[1] + right[words], minlength=total.size)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], names=["pair", "n"])

    found = ids.select("ids").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape[0] * shape[1])
    matrix[found["pair"].to_numpy()] = found["n"].to_numpy()
    return matrix.reshape(shape)


def _entropy(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1e-12))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word by exchange clustering of a square matrix of word bigrams.

    Words start dealt out in turn. Each is taken out of its class and put where it raises the
    likelihood most: the sum of ``n log n`` over class bigrams, less that over the classes.
    """
    of = np.arange(len(bigrams)) % classes
    member = np.eye(classes)[of]
    table = member.T @ bigrams @ member
    left, right = bigrams.sum(1), bigrams.sum(0)
    lefts, rights = member.T @ left, member.T @ right

    def shift(w: int, c: int, sign: int, out: np.ndarray, into: np.ndarray) -> None:
        member[w, c] = sign > 0
        table[c] += sign * out
        table[:, c] += sign * into
        table[c, c] += sign * bigrams[w, w]
        lefts[c] += sign * left[w]
        rights[c] += sign * right[w]

    for _ in range(sweeps):
        moved = 0
        for w, old in enumerate(of):
            member[w] = 0
            out, into = bigrams[w] @ member, bigrams[:, w] @ member
            shift(w, old, -1, out, into)
            now = _entropy(table)
            after, before = _entropy(table + out) - now, _entropy(table + into[:, None]) - now
            gain = after.sum(1) - after.diagonal() + before.sum(0) - before.diagonal()
            gain += _entropy(table.diagonal() + out + into + bigrams[w, w]) - now.diagonal()
            gain -= _entropy(lefts + left[w]) - _entropy(lefts) + _entropy(rights + right[w]) - _entropy(rights)
            best = int(gain.argmax())
            of[w] = best if gain[best] > gain[old] + 1e-6 else old
            shift(w, of[w], 1, out, into)
            moved += of[w] != old
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What scores a text: logarithms (base 10) by word number, 0 being any rare word."""

    frequent: list[bytes]
    base: np.ndarray  # of a word's count, smoothed
    emission: np.ndarray  # of a word's share of its class; 0 for rare words, which get theirs by the join
    classes: np.ndarray
    transition: np.ndarray
    end: int
    tokens: int
    distinct: int
    rare_tokens: int

    def rare_emission(self, n: Column) -> Column:
        """The share of the class of rare words that a word seen ``n`` times has."""
        kinds = self.distinct - len(self.frequent) + 1
        return F.log10((n + SMOOTHING) / F.lit(self.rare_tokens + SMOOTHING * kinds))

    def score_frequent(self, ids: pa.Array) -> list[np.ndarray]:
        """By text: tokens, frequent ones, and the sums of ``base`` and of the class model's logarithms."""
        before, words, starts = _bigrams(ids, self.end)
        model = self.transition[self.classes[before], self.classes[words]] + self.emission[words]
        return [np.add.reduceat(x, starts) for x in (np.ones(words.size, np.int64), (words > 0).astype(np.int64), self.base[words], model)]


def learn(vocabulary: DataFrame, ids: Callable[[list[bytes]], DataFrame]) -> ClassModel:
    """A model of the counted ``vocabulary``; ``ids`` gives the training texts as numbers of frequent words."""
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent, counts = [bytes(r["word"]) for r in top], np.array([0, *(r["n"] for r in top)], float)
    end = frequent.index(END) + 1 if END in frequent else 0
    training = ids(frequent)

    # Group 0 of every table below is the class of rare words.
    number = np.arange(len(counts))
    core = np.where(number <= EXCHANGED, number, 0)
    classes = np.zeros(len(counts), np.int64)
    if len(counts) > 1:
        near = pair_counts(training, end, core, core)
        size = len(near) - 1
        classes[1:size + 1] = 1 + exchange(near[1:, 1:], min(CLASSES, size))
        if len(counts) > size + 1:
            known = classes.copy()
            pull = np.zeros((len(counts), CLASSES + 1))
            for matrix in (pair_counts(training, end, known, number).T, pair_counts(training, end, number, known)):
                matrix = matrix[:, 1:CLASSES + 1]
                # How much likelier each class is beside a class than by itself.
                joint = np.array([matrix[known == c].sum(0) for c in range(1, CLASSES + 1)]) + SMOOTHING
                lift = np.log(joint / joint.sum(0) / (joint.sum(1, keepdims=True) / joint.sum()))
                pull[:, 1:] += matrix @ lift.T
            classes[size + 1:] = 1 + pull[size + 1:, 1:].argmax(1)

    steps = np.zeros((CLASSES + 1, CLASSES + 1))
    found = pair_counts(training, end, classes, classes)
    steps[:found.shape[0], :found.shape[1]] = found
    share = (steps.sum(0) + SMOOTHING) / (steps.sum() + SMOOTHING * len(steps))
    transition = (steps + BACKOFF * share) / (steps.sum(1, keepdims=True) + BACKOFF)
    in_class = np.bincount(classes[1:], counts[1:], CLASSES + 1)
    emission = np.log10(np.maximum(counts, 1) / np.maximum(in_class[classes], 1))
    emission[0] = 0
    base = np.log10(counts + SMOOTHING)
    base[0] = 0
    return ClassModel(frequent, base, emission, classes, np.log10(transition), end, tokens, distinct, int(tokens - counts.sum()))


def scores(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score`` of every text. The model learns from the rows where ``training`` holds."""
    kept = [c for c in docs.columns if c != text_col]
    texts = docs.select(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(kept)),
                        F.coalesce(training, F.lit(False)).alias("training"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    vocabulary = staged(word_counts(texts.where("training")), "vocabulary")
    made: list[DataFrame] = []

    def ids(frequent: list[bytes]) -> DataFrame:
        made.append(staged(numbered(texts.withColumn("row", F.monotonically_increasing_id()), frequent), "numbered"))
        return made[0].where("training")

    model = learn(vocabulary, ids)
    held = made[0]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                *others, ids = batch.columns
                yield pa.record_batch([*others, *map(pa.array, model.score_frequent(ids))], names=schema.names)

    plain = held.drop("rare", "training").select(*(c for c in held.columns if c not in ("rare", "training", "ids")), "ids")
    schema = plain.drop("ids").schema
    for name, kind in (("n_tokens", "long"), ("frequent", "long"), ("base", "double"), ("model", "double")):
        schema = schema.add(name, kind)
    seen = F.coalesce("n", F.lit(0))
    rare = (held.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare"), F.sum(F.log10(seen + SMOOTHING)).alias("rare_base"),
                                F.sum(model.rare_emission(seen)).alias("rare_model")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    unit = F.log10(F.lit(model.tokens + SMOOTHING * (model.distinct + 1)))
    return plain.mapInArrow(scored, schema).join(rare, "row", "left").select(
        *(F.col(f"k{i}").alias(c) for i, c in enumerate(kept)), "n_tokens",
        (F.col("frequent") + zero("rare")).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base") - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("model") + zero("rare_model")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log probability, learnt from four fifths of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return scores(docs.select("doc_id", held_out.alias("held_out"), "text"), ~held_out)
