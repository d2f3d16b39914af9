from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sightline.llm import class_model as cm


def test_exchange_finds_words_that_stand_in_the_same_places():
    rng = np.random.default_rng(1)
    bigrams = np.zeros((12, 12))
    word = 0
    for _ in range(4000):  # a word of one half is followed by one of the other
        following = int(rng.integers(6)) + (6 if word < 6 else 0)
        bigrams[word, following] += 1
        word = following
    found = cm.exchange(bigrams, 2)
    assert len(set(found[:6])) == 1 and len(set(found[6:])) == 1 and found[0] != found[6]


def test_counts_are_exact_and_the_model_beats_single_words(spark, monkeypatch):
    # Made-up texts in two "languages", with a vocabulary much larger than the table of frequent words.
    monkeypatch.setattr(cm, "FREQUENT", 40)
    monkeypatch.setattr(cm, "EXCHANGED", 20)
    monkeypatch.setattr(cm, "CLASSES", 4)
    rng = random.Random(2)
    texts = [" ".join(f"{'Ab'[i % 2]}{min(int(rng.paretovariate(0.8)), 400)}" for _ in range(60)) for i in range(300)]
    texts += [None, "", "never seen", texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    rows = {r["doc_id"]: r for r in cm.scores(docs, F.col("doc_id") % 4 != 1).collect()}
    words = lambda t: [*(t or "").lower().split(), "\n"]
    counts = Counter(w for i, t in enumerate(texts) if i % 4 != 1 for w in words(t))
    total = sum(counts.values())
    for i, t in enumerate(texts):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words(t))
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words(t)), sum(counts[w] > 0 for w in words(t)), total)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
    held_out = [r for i, r in rows.items() if i % 4 == 1 and i < 300]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = cm.scores(docs, F.lit(False)).collect()[0]
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and row["score"] <= 0
    assert cm.scores(docs.limit(0), F.lit(True)).count() == 0
