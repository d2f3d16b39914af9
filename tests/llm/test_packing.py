from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sightline.llm import packing


def fewest_by_brute_force(items: list[int], capacity: int) -> int:
    best = len(items)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= items[i]:
                at = rooms.index(room)
                place(i + 1, [*rooms[:at], room - items[i], *rooms[at + 1:]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_search_finds_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(5, 25)
        items = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9))]
        found = packing.complete_bins(Counter(items), capacity)
        assert sum((Counter({s: h.count(s) * n for s in set(h)}) for h, n in found), Counter()) == Counter(items)
        assert all(sum(h) <= capacity for h, _ in found)
        assert sum(n for _, n in found) == fewest_by_brute_force(sorted(items, reverse=True), capacity)


def test_search_leaves_the_first_filling_without_waste():
    # Beside the 10, 7 and 3 fill a sequence, but only 6 and 4 lead to three full ones.
    found = packing.complete_bins(Counter([10, 9, 9, 8, 7, 6, 4, 4, 3]), 20)
    assert sum(n for _, n in found) == 3


def test_a_deep_search_holds_one_table_of_counts():
    rng = random.Random(0)
    counts = Counter({size: rng.randint(1, 12) for size in range(300, 2049)})
    tracemalloc.start()
    found = packing.complete_bins(counts, 2048, visits=20_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(n * len(h) for h, n in found) == counts.total()
    assert peak < 8 << 20


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizers_ids_and_sequences_have_no_gaps(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = [None, "", "a", "a", "Hello, world's  end\n\n", "naïve <|endoftext|> x", "word " * 700, " " * 1_200_000 + "word", "ab 12!? " * 900]
    rows = [(i if i != 3 else 2, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = packing.packed_documents(docs, vocabulary).collect()
    want = Counter()
    for doc, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids), 2048), len(ids)]
        want.update((doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(tuple(r)[:5] for r in found) == want
    by_sequence: dict[int, list] = {}
    for r in found:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_table(spark, vocabulary):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
