from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sightline.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows: list[tuple], support: int, top: int) -> dict[str, list[tuple]]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found = [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
        if found:
            out[lang] = found
    return out


def made_up_rows() -> list[tuple]:
    """Made-up texts: words with a few phrases set among them, in two languages and without one."""
    rng = random.Random(4)
    phrases = ["New York city", "over and over and over", "a a a a", "größer als", "one, two three", "tab\tbetween words", "x\x00y z"]
    rows = []
    for i in range(400):
        words = [rng.choice(phrases) if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.7)) % 50}" for _ in range(rng.randrange(60))]
        rows.append((i, rng.choice([" ", "  "]).join(words) + rng.choice(["", ".", "\n", "!?"]), rng.choice(["en", "en", "de", None]), "x", 1))
    return rows + [(1, None, "en", "x", 1), (2, "", "fr", "x", 1), (3, "...", None, "x", 1)]


@pytest.mark.parametrize("held, bits", [(1 << 20, 27), (400, 15)])
def test_phrases_equal_brute_force(spark, monkeypatch, held, bits):
    monkeypatch.setattr(co, "HELD", held)
    monkeypatch.setattr(co, "TABLE_BITS", bits)
    rows = made_up_rows()
    found: dict[str, list] = {}
    for r in co.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), support=20, top=60).orderBy("lang", "rank").collect():
        found.setdefault(r["lang"], []).append(tuple(r))
    want = brute_force(rows, 20, 60)
    assert found == want and min(map(len, want.values())) > 10


def test_phrases_frequent_in_one_shard_alone_do_not_go_on(spark):
    """Made-up words: each shard has one of its own 15 times, and all share one."""
    rows = [("en", bytearray(f"own{i} shared".encode())) for i in range(4) for _ in range(15)]
    texts = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "lang string, text binary")
    found = lambda support: co.frequent(texts, 1, None, support, co.shard_shares(texts)).count()
    assert [found(15), found(20), found(61)] == [5, 1, 0]


def test_scores_beyond_64_bits(spark):
    counts = [("en", None, 0, 4 * 10**14), ("en", "a", 1, 3 * 10**12), ("en", "b", 1, 2 * 10**12), ("en", "a b", 2, 10**12)]
    row = co.scored(spark.createDataFrame(counts, "lang string, phrase string, size int, a long")).first()
    assert row["score"] == 1000 * 10**12 * 4 * 10**14 // (3 * 10**12 * 2 * 10**12)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
