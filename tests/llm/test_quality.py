from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sightline.llm import quality


def made_up_texts(n: int) -> list[tuple[int, str, int]]:
    """Sentences (good), and shouted or repeated words (bad), a quarter of them bad."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(30, 90))]
        good = int(i % 4 > 0)
        text = " ".join(words).capitalize() + "." if good else rng.choice([" ".join(words).upper() + "!!", (words[0] + " ") * 80])
        rows.append((i, text, good))
    return rows


def test_held_out_texts_are_told_apart_and_the_prior_is_close():
    rows = made_up_texts(8000)
    seen = np.stack([quality.features(t.encode()) for _, t, _ in rows])
    good = np.array([g for *_, g in rows])
    model = quality.fit(seen[:3000][good[:3000] == 1], seen[3000:6000])
    assert abs(model.prior - 0.75) < 0.1
    assert ((model.score(seen[6000:]) >= quality.ACCEPTED) == good[6000:]).mean() > 0.97


def test_scores_of_odd_rows_and_without_labels(spark):
    rows = made_up_texts(300)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (1, rows[1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows] + [(None, 1), (2, None)], "doc_id long, quality int")
    model = quality.trained_on_labels(docs, labels)
    scored = docs.withColumn("score", quality.quality_score(F.col("text"), model)).collect()
    assert len(scored) == 303 and all(0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if r["doc_id"] == 1}) == 1
    assert quality.trained_on_labels(docs, labels.where("quality = 7")) is None
    assert docs.select(quality.quality_score(F.col("text"), None).alias("s")).distinct().collect()[0]["s"] == 1.0
