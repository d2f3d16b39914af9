from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up sentences, copies of some, shouted texts, two leaks of a benchmark item, and odd rows."""
    rng = random.Random(12)
    sentence = lambda: " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 9))) for _ in range(80)).capitalize() + "."
    good = [sentence() for _ in range(300)]
    item = " ".join(sentence().split()[:30])
    rows = [(i, t) for i, t in enumerate(good)] + [(1000 + i, sentence().upper() + "!!") for i in range(100)]
    rows += [(2000 + i, good[i]) for i in range(10)] + [(3000, f"{sentence()} {item} {sentence()}"), (None, f"{item} {sentence()}")]
    rows += [(3, sentence()), (4, good[4]), (None, sentence())]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1000), None) for i, _ in rows if i is not None], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, item


def test_stages_drop_what_they_should_and_keep_the_rest(spark, corpus):
    folder, rows, item = corpus
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = lambda df: sorted((str(r["doc_id"]), r["text"]) for r in df.collect())
    named = lambda chosen: sorted((str(i), t) for i, t in chosen)

    scored = texts(stages["quality classifier"](spark, docs, folder))
    assert sum(t.endswith("!!") for _, t in scored) < 5 and sum(not t.endswith("!!") for _, t in scored) > 0.97 * (len(rows) - 100)
    one_each = texts(stages["SimHash near-dedup"](spark, docs, folder))
    assert one_each == named({r for r in rows if not (r[0] and 2000 <= r[0] < 2010)})
    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns and texts(clean) == named(r for r in rows if item not in r[1])


def test_long_texts_with_many_passages_are_dropped_without_filling_the_memory(spark, scratch):
    items = [" ".join(f"item{i}word{j}" for j in range(30)) for i in range(100)]
    between = " ".join(f"w{j}" for j in range(2970))
    docs = spark.createDataFrame([(1, " ".join(f"{item} {between}" for item in items)), (2, between)], "doc_id long, text string")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = dict(corpus_pipeline.STAGES)["benchmark decontamination"](spark, docs, scratch)
    assert [r["doc_id"] for r in clean.collect()] == [2]


def test_run_packs_what_is_left_and_takes_an_empty_table(spark, corpus, scratch):
    folder, _, _ = corpus
    found = corpus_pipeline.run(spark, folder)
    assert 280 < found.count() < 320 and found.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
