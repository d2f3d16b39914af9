from __future__ import annotations

import hashlib
import random

from sightline.llm import edit_fingerprints as ef


def test_likeness_follows_edits():
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    few, many, other = text[:2000] + "xyz" + text[2000:], list(text), "".join(rng.choice("abcdefgh ") for _ in range(4000))
    for at in rng.sample(range(4000), 400):
        many[at] = "z"
    first, *rest = ef.fingerprints([text, text, few, "".join(many), other, ""])
    near = [ef.likeness(first, r) for r in rest]
    assert near[0] == 1 and near[1] > near[2] > near[3] and near[3] < 0.3
    assert rest[-1] == "0" * ef.SLOTS


def test_each_text_is_edited_with_the_next_in_descending_order(spark):
    rng = random.Random(8)
    rows = {i * 7: "".join(rng.choice("aé🙂 b") for _ in range(rng.randint(0, 60))) for i in range(200)}
    rows[7] = None
    found = ef.edited_fingerprints(spark.createDataFrame([(i, t, 0) for i, t in rows.items()], "doc_id long, text string, block int")).collect()
    ids = sorted(rows, reverse=True)
    want = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = rows[i] or "", rows[after] or ""
        cut = len(text) // 3
        want[i] = len(text), hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in found} == want


def test_one_and_no_documents(spark):
    one = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    row = ef.edited_fingerprints(one).collect()[0]
    assert row["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and row["near_next"] == 1
    assert ef.edited_fingerprints(one.limit(0)).count() == 0


def test_similar_texts_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(ef, "BLOCK", 3)
    rng = random.Random(11)
    rows = []
    for group in range(6):
        text = [rng.choice("abcdefghijk ") for _ in range(1500)]
        for copy in range(5):
            text[300 * copy] = "*"  # each copy has one edit more than the last
            rows.append((group * 10 + copy, "".join(text)))
    rows += [(90, None), (91, ""), (0, rows[0][1])]
    found = ef.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = dict(zip((i for i, _ in rows), ef.fingerprints([t or "" for _, t in rows])))
    want = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads by one link in each turn at least
        want = {i: min(want[j] for j in prints if ef.likeness(prints[i], prints[j]) >= 0.8) for i in prints}
    assert sorted((r["id"], r["component"]) for r in found) == sorted((i, want[i]) for i, _ in rows)
    assert len(set(want.values())) < 20 and all(i // 10 == c // 10 for i, c in want.items())
