from __future__ import annotations

import itertools
import random

from sightline.llm import decontamination as dc


def test_leaks_are_found_and_clean_documents_left_alone(spark, monkeypatch):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = [some(30) for _ in range(12)] + [some(5)]
    rows, want = [(100, None), (101, ""), (102, " ".join(items[12] + some(60)))], {(102, 12)}
    for i, item in enumerate(items[:12]):
        passage = item[:]
        for at in range(i % 5, 30, 7):  # a substitution in every seven words
            passage[at] = "other"
        rows.append((i, " ".join(some(40 * i)) + " " + " ".join(passage).upper() + "! " + " ".join(some(25))))
        want.add((i, i))
        rows.append((50 + i, " ".join(some(200) + item[:6] + some(50))))
    rows += [(7, rows[3 + 14][1])]  # a repeated row
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, seed string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    whole = dc.leaks(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, whole)) == sorted(want)
    monkeypatch.setattr(dc, "BROADCAST_SEEDS", 100)
    assert sorted(map(tuple, dc.leaks(docs, benchmark).select("doc_id", "item_id").collect())) == sorted(want)


def test_any_two_substitutions_in_a_short_passage_leave_it_found(spark):
    rows, items = [], []
    for n in (10, 13):
        items.append((n, " ".join(f"word{i}" for i in range(100 * n, 100 * n + n))))
        for a, b in itertools.combinations(range(n), 2):
            changed = ["other" if i in (a, b) else w for i, w in enumerate(items[-1][1].split())]
            rows.append((1000 * n + 20 * a + b, " ".join(["before", *changed, "after"])))
    found = dc.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i // 1000) for i, _ in rows}


def test_items_and_documents_without_ids(spark):
    text = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, text, "x"), (None, text, "x"), (1, text + " more", "y")], "item_id long, text string, passage string")
    found = dc.leaks(docs, benchmark).select("doc_id", "item_id", "doc_word", "agreeing_words").collect()
    assert sorted(map(tuple, found), key=str) == [(None, 1, 0, 20), (None, None, 0, 20)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.leaks(docs, none).count() == 0
    assert dc.leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_short_items_leave_ordinary_documents_alone(spark):
    docs = [(1, "We walked along the river to the next town."), (2, "Town?"), (3, "Quiz: What is the longest river? (3 points)"), (4, "the river bank")]
    items = [(1, "Town?"), (2, "the river"), (3, "What is the longest river?")]
    found = dc.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(2, 1), (3, 3)}


def test_memory_holds_a_long_text_with_many_passages(spark):
    """Every hit of a passage once held all words of the text, which took tens of gigabytes here."""
    items = [" ".join(f"item{i}word{j}" for j in range(30)) for i in range(100)]
    between = " ".join(f"w{j}" for j in range(2970))
    text = " ".join(f"{item} {between}" for item in items)
    found = dc.leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {tuple(r)[1:] for r in found.collect()} == {(i, 3000 * i, 30, 30, 1.0) for i in range(100)}


def test_passages_across_the_parts_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(dc, "PART_WORDS", 40)
    item = [f"item{j}" for j in range(30)]
    docs = [(n, " ".join([f"w{j}" for j in range(n)] + item + [f"v{j}" for j in range(n % 7)])) for n in range(130)]
    cut = [(1000 + n, " ".join(item[n:] + ["w"] * 100)) for n in range(1, 5)]  # the item's first words are missing
    items = [(1, " ".join(item)), (2, "v0 v1"), (3, "v1 v2 v3 v4 v5")]
    found = dc.leaks(spark.createDataFrame(docs + cut, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = {(n, 1, n, 30) for n in range(130)} | {(1000 + n, 1, -n, 30 - n) for n in range(1, 5)} | {(n, 3, n + 31, 5) for n in range(130) if n % 7 == 6}
    assert {(r["doc_id"], r["item_id"], r["doc_word"], r["agreeing_words"]) for r in found.collect()} == want
