from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from sightline.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, at string, k1 int"


def brute_force(rows: list[tuple]) -> set[tuple]:
    """The nodes by walking every prefix of every conversation."""
    told: dict[int, list] = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            told.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(ts)] for c, ts in told.items()}
    whole = {}
    for c in told:
        h = zlib.crc32(str(c).encode()) % 4
        whole[c] = tuple(told.get(c - c % 20, [])[:h] + told[c][h:])
    members: dict[tuple, list[int]] = {}
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = set()
    for node, convs in members.items():
        under = [m for m in members if m[:len(node)] == node]
        inner = {m[:-1] for m in members if m}
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in under if m)
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == node)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in under), sum(m not in inner for m in under), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def nodes(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = ct.trie(ct.with_shared_openings(ct.ordered_turns(table)))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return [tuple(r) for r in found.collect()]


@pytest.mark.parametrize("block", [2, 4096])
def test_nodes_equal_brute_force(spark, monkeypatch, block):
    # Made-up chat turns: few distinct ones, so that conversations branch, repeat and end inside others.
    monkeypatch.setattr(ct, "BLOCK", block)
    rng = random.Random(3)
    rows = []
    for conv in [*range(0, 45), 61, 62, 63, 64, 107]:
        for turn in range(rng.choice([1, 1, 2, 3, 5, 9])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hello", "hello  there you", "a\tb", ""]), "x", 1))
    rows += [(3, None, None, None, "x", 1), (3, None, "user", "no number", "x", 1), (4, 0, "user", "again", "x", 1),
             (4, 0, "user", "again", "x", 1), (None, 0, "user", "nobody", "x", 1)]
    found = nodes(spark, rows)
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_turnless_conversations_and_empty_table(spark):
    # Conversation 21 takes more turns from its missing group opener than it has itself.
    lone = next(c for c in range(21, 40) if zlib.crc32(str(c).encode()) % 4 == 3)
    rows = [(lone, 0, "user", "hi", "x", 1)]
    assert set(nodes(spark, rows)) == brute_force(rows) == {
        (lone, 0, None, 1, 0, 1, 0, hashlib.sha256(str(lone).encode()).hexdigest())}
    assert nodes(spark, []) == []
