"""A quality classifier learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the risk of a linear classifier is written with the trusted
positives, the unlabelled texts and the share of positives among those (the class prior), and
its part for the unseen negatives is kept from going below zero. The prior is estimated from a
first classifier of positives against unlabelled texts: where hardly any negative reaches a
score, the unlabelled texts reach it as often as positives do, times the prior.

Texts are seen by their characters, lines and repetitions only. Defined cases: null and empty
texts get the score of their (zero) features; repeated rows get equal scores; without a trusted
positive every score is 1, so that nothing is rejected for want of examples.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.tables import read_table

# Texts of each kind that the classifier learns from at most, the first by a hash of their ids.
SAMPLE = 12_000
ACCEPTED = 0.3
STEPS = 600
RATE = 0.03
DECAY = 1e-4

# Kinds of bytes: letters, capitals, digits, white space, marks of sentences, other signs, UTF-8 parts.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b"\t\v\f", b".", b",",
          b"!?", b"'\"`", b":;-", b"()[]{}<>", b"|/\\_=+~", b"#$%&*@^", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100))]
_KIND = bytes(next((k for k, chars in enumerate(_KINDS) if b in chars), 5) for b in range(256))
FEATURES = len(_KINDS) ** 2 + 8


def features(text: bytes | None) -> np.ndarray:
    """What a UTF-8 text looks like: shares of neighbouring kinds of bytes, and measures of repetition."""
    found = np.zeros(FEATURES, np.float32)
    if not text:
        return found
    kinds = np.frombuffer(text.translate(_KIND), np.uint8)
    pairs = np.bincount(kinds[:-1] * np.uint8(16) + kinds[1:], minlength=256)
    found[:256] = np.sqrt(pairs / max(1, kinds.size - 1))
    words, lines = text.split(), text.split(b"\n")
    if words:
        found[256:] = (
            np.log1p(len(words)), len(set(words)) / len(words), np.log1p(len(text) / len(words)),
            sum(map(bytes.__eq__, words, words[1:])) / len(words), len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)),
            len(zlib.compress(text, 1)) / len(text), sum(map(bytes.isupper, words)) / len(words))
    return found


@dataclass
class QualityModel:
    """A linear classifier of scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(((rows - self.mean) / self.scale) @ self.weights + self.bias, -30, 30)))


def _fit(good: np.ndarray, any_: np.ndarray, prior: float | None) -> tuple[np.ndarray, float]:
    """Weights and bias by Adam steps on the non-negative risk, or, without a prior, on the plain
    risk of telling ``good`` from ``any_``."""
    rows = np.concatenate([good, any_])
    n, weights = len(good), np.zeros(rows.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = rows @ weights[:-1].astype(np.float32) + np.float32(weights[-1])
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        pull = np.empty(len(rows))
        if prior is None:
            pull[:n], pull[n:] = (p[:n] - 1) / n, p[n:] / len(any_)
        else:
            negative = np.logaddexp(0, z[n:]).mean() - prior * np.logaddexp(0, z[:n]).mean()
            pull[:n], pull[n:] = -prior * p[:n] / n, p[n:] / len(any_)
            if negative < 0:  # step back from a risk that no negatives can have
                pull = -pull
            else:
                pull[:n] += prior * (p[:n] - 1) / n
        slope = np.append(pull.astype(np.float32) @ rows, pull.sum()) + DECAY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def estimate_prior(good: np.ndarray, any_: np.ndarray) -> float:
    """The share of positives among ``any_``, from scores of texts that the scoring model didn't see.

    The least ratio between the shares of ``any_`` and of ``good`` that reach a score, each widened
    by its sampling error; scores that fewer than a tenth of the positives reach are not asked.
    """
    marks = np.quantile(good, np.linspace(0, 0.9, 91))
    reach = lambda s: (s[:, None] >= marks).mean(0)
    error = np.sqrt(1 / len(good)) + np.sqrt(1 / len(any_))
    best = np.argmin((reach(any_) + error) / reach(good))
    return float(np.clip(reach(any_)[best] / reach(good)[best], 0.05, 0.99))


def fit(good: np.ndarray, any_: np.ndarray) -> QualityModel:
    """The classifier of the features of trusted positives and of unlabelled texts."""
    shuffled = np.random.default_rng(0)
    good, any_ = shuffled.permutation(good), shuffled.permutation(any_)
    both = np.concatenate([good, any_])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    good, any_ = (good - mean) / scale, (any_ - mean) / scale
    weights, bias = _fit(good[::2], any_[::2], None)
    prior = estimate_prior(good[1::2] @ weights + bias, any_[1::2] @ weights + bias) if min(len(good), len(any_)) > 1 else 0.5
    return QualityModel(mean, scale, *_fit(good, any_, prior), prior)


def learn(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """A model from the documents whose ids are in ``trusted`` and from ``docs`` as unlabelled texts;
    None without either."""
    key = F.xxhash64(id_col)
    first = lambda ids: ids.select(id_col).distinct().orderBy(key, id_col).limit(SAMPLE)
    chosen = (first(trusted).withColumn("good", F.lit(1)).unionByName(first(docs).withColumn("good", F.lit(0)))
              .groupBy(id_col).agg(F.max("good").alias("good"), F.min("good").alias("least")))
    # At most twice SAMPLE ids, and the features of their texts.
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), id_col)

    @F.arrow_udf("array<float>")
    def seen(text: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in text], pa.list_(pa.float32()))

    found = texts.select("good", "least", seen("text").alias("f")).toArrow()
    rows = found["f"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    good, any_ = rows[found["good"].to_numpy() == 1], rows[found["least"].to_numpy() == 0]
    return fit(good, any_) if len(good) and len(any_) else None


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability that a text is good."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([float(model.score(features(t.as_py()))) for t in texts], pa.float64())

    return scored(text.cast("binary"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, from whose labels nothing is learnt."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def trained_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """The model of the good labels outside the held-out fifth."""
    return learn(docs.where(~held_out()), labels.where((F.col("quality") == 1) & ~held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is accepted."""
    docs = read_table(spark, sf_dir, "documents")
    model = trained_on_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
