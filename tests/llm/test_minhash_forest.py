from __future__ import annotations

import random

import numpy as np
import pytest

from sightline.llm import minhash_forest as mf

SCHEMA = "doc_id long, text string, node string, size int"


def shingles(text: str | None) -> frozenset:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))


def brute_force(rows: list[tuple]) -> dict[int, tuple]:
    sets = {r[0]: shingles(r[1]) for r in rows}
    found, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and found[b] < found[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    found[a], changed = found[b], True
    return {i: (len(sets[i]), found[i]) for i in sets}


def made_up_texts() -> list[str | None]:
    """Made-up texts: families whose members change a few words each, some in a chain and some around one text."""
    rng = random.Random(11)
    texts: list[str | None] = []
    for family in range(6):
        start = [f"w{rng.randrange(500)}" for _ in range(60)]
        words = start
        for _ in range(14):
            words = (words if family % 2 else start)[:]
            for _ in range(rng.choice([1, 2, 3, 5])):
                words[rng.randrange(60)] = f"c{rng.randrange(500)}"
            texts.append(" ".join(words))
    return texts + [texts[0], texts[3].upper(), "", None, " \t\n", "one", "One", "two words", "two  words", "Ærlig talt", "x " * 9000]


@pytest.mark.parametrize("dense, cell", [(2048, 1 << 20), (3, 150)])
def test_groups_equal_brute_force(spark, monkeypatch, dense, cell):
    monkeypatch.setattr(mf, "DENSE", dense)
    monkeypatch.setattr(mf, "CELL", cell)
    rows = [(i + 1, t, "other", 0) for i, t in enumerate(made_up_texts())]
    found = mf.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = brute_force(rows)
    assert {r["id"]: (r["size"], r["component"]) for r in found} == want and len(found) == len(rows)
    assert 10 < len({c for _, c in want.values()}) < len(rows) - 30


def test_regions_find_what_neighbours_missed(spark, monkeypatch):
    # With no neighbour compared, every link must come from the search of whole regions.
    monkeypatch.setattr(mf, "NEAREST", 0)
    rows = [(i + 1, t, "other", 0) for i, t in enumerate(made_up_texts())]
    found = mf.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["id"]: (r["size"], r["component"]) for r in found} == brute_force(rows)


def test_labels_agree_as_often_as_sets_do():
    rng = np.random.default_rng(2)
    shared, own, other = (rng.integers(0, 1 << 63, n, np.uint64) for n in (3200, 400, 400))
    one, two = (mf.labels(np.concatenate([shared, x])) for x in (own, other))
    levels = [(one ^ two) >> (mf.LEVEL_BITS * i) & (1 << mf.LEVEL_BITS) - 1 == 0 for i in range(mf.LEVELS)]
    assert abs(np.mean(levels) - 0.8) < 0.12


def test_repeated_ids_and_empty_table(spark):
    text = "a b c d e f g h"
    rows = [(1, text, "", 0), (1, text, "", 0), (1, "other words", "", 0), (None, text, "", 0), (2, text + " i", "", 0), (None, None, "", 0)]
    found = sorted(map(tuple, mf.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(1, 7, 1), (1, 7, 1), (1, 1, 1), (None, 7, 1), (2, 8, 1), (None, 0, None)], key=str)
    assert mf.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
