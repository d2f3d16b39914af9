from __future__ import annotations

import random

import xxhash

from sightline.llm import near_dedup as nd


def brute_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_brute_force():
    texts = [None, "", " \n", "one", "One two", "a b c d a b c d", "Æ b\tC  d\ne", "x " * 70_000]
    assert [nd.fingerprint(None if t is None else t.encode()) for t in texts[:-1]] == [brute_fingerprint(t) for t in texts[:-1]]
    assert nd.fingerprint(texts[-1].encode()) == brute_fingerprint("x x x")


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(1)
    masks = nd.covering_masks(3)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(difference & (m % (1 << 64)) == 0 for m in masks)


def components_by_brute_force(fps: dict[int, int], radius: int) -> dict[int, int]:
    found = dict(zip(fps, fps))
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= radius and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_groups_equal_brute_force(spark, monkeypatch):
    # Made-up texts: chains of copies that differ by a word, exact copies, and texts without words.
    monkeypatch.setattr(nd, "BLOCK", 4)
    rng = random.Random(5)
    texts = []
    for _ in range(8):
        words = [f"w{rng.randrange(999)}" for _ in range(300)]
        for _ in range(9):
            words = words[:]
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0], "", None, "  ", "one two", "One Two"]
    rows = [(i + 1, t, "other") for i, t in enumerate(texts)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    want = components_by_brute_force({i: brute_fingerprint(t) for i, t, _ in rows}, 3)
    assert {r["id"]: r["component"] for r in found} == want
    assert len(set(want.values())) < len(want) - 10


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: two groups whose smallest id is the same, a group without ids, and repeated rows.
    rng = random.Random(6)
    first, second, third, single = (" ".join(f"w{rng.randrange(999)}" for _ in range(400)) for _ in range(4))
    near = lambda text: text + " w1"
    rows = [(1, first), (5, near(first)), (1, second), (3, second), (None, second), (None, third), (None, near(third)),
            (7, single), (7, single), (None, None), (9, ""), (8, " ")]
    docs = spark.createDataFrame([(*r, "x", 2) for r in rows], "doc_id long, text string, key string, n int")
    kept = nd.one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(found) == 5 and {(1, first), (1, second), (7, single), (8, " ")} < set(found)
    assert sum(i is None and t in (third, near(third)) for i, t in found) == 1
    assert nd.one_of_each_group(docs.limit(0)).count() == 0
