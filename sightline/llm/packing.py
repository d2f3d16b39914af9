"""Best-fit packing of tokenised documents into training sequences.

Documents become pieces of at most ``capacity`` tokens. Only the number of pieces of each
length matters for a packing, so the search runs over that table, which has at most
``capacity`` rows however many documents there are. It is bin completion: take the largest
piece left, enumerate the undominated fillings of the space beside it, follow the one that
wastes least, and turn back where the waste so far rules out fewer sequences than the best
packing known. Best-fit decreasing gives the first packing to beat. Pieces then find their
places by their number within their length.

Defined cases: a null or empty text is a document of one token, its end; repeated rows are
packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm.common import ranked, staged
from sightline.llm.token_counts import byte_symbols
from sightline.sources.tables import read_table

CAPACITY = 2048
END = 0
# How byte-level vocabularies of this kind split a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Steps of the search before it settles for the best packing found.
VISITS = 500_000

Packing = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many such sequences


@lru_cache(1)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, whose ids are also its merge ranks."""
    spec = json.loads(vocabulary)
    to_byte = {c: b for b, c in enumerate(byte_symbols())}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
             if all(c in to_byte for c in token)}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def pieces(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document: its place in the document, length and checksum of its ids."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = encoding(vocabulary)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of white space too long for its word pattern
                return np.array(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), END).astype("<u4")
                first = ids.size % capacity or capacity
                starts = [0, *range(first, ids.size, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], ids.size]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)] if rows else
                                  [pa.array([], t) for t in TYPES], names=NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def best_fit(counts: Mapping[int, int], capacity: int) -> Packing:
    """Best-fit decreasing: each piece goes where it leaves the least room, largest pieces first."""
    open_by_room: dict[int, Counter] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        for room in sorted(r for r in open_by_room if r >= size):
            fits = room // size
            for held, n in list(open_by_room[room].items()):
                if not left:
                    break
                full, rest = min(n, left // fits), 0
                if full < n:
                    rest = left - full * fits if left - full * fits < fits else 0
                for copies, each in ((full, fits), (1, rest)):
                    if copies and each:
                        open_by_room[room][held] -= copies
                        open_by_room.setdefault(room - each * size, Counter())[held + (size,) * each] += copies
                        left -= copies * each
                if not open_by_room[room][held]:
                    del open_by_room[room][held]
        fits = capacity // size
        for copies, each in ((left // fits, fits), (1, left % fits)):
            if copies and each:
                open_by_room.setdefault(capacity - each * size, Counter())[(size,) * each] += copies
    return [(held, n) for groups in open_by_room.values() for held, n in groups.items() if n]


def fillings(counts: Mapping[int, int], room: int) -> Iterator[tuple[int, tuple[int, ...]] | None]:
    """All undominated fillings of ``room`` as ``(waste, lengths)``, the least waste first, worked out as they are
    asked for. Each ``None`` between them is a step that led to none.

    A filling is dominated when a left-out piece could join it, or take the place of one of its pieces or of two
    of them and waste less. A single piece that fills the room dominates all others. ``counts`` is read at every
    step, so it must be the same whenever the next filling is asked for.
    """
    sizes = array("q", sorted(size for size, n in counts.items() if n and size <= room))
    upto = array("q", accumulate(size * counts[size] for size in sizes))

    def summing(target: int, top: int) -> Iterator[tuple[int, ...] | None]:
        if not target:
            yield ()
            return
        for i in range(min(top, bisect_right(sizes, target)) - 1, -1, -1):
            if upto[i] < target:
                break
            for n in range(min(counts[sizes[i]], target // sizes[i]), 0, -1):
                for rest in summing(target - n * sizes[i], i):
                    yield None if rest is None else (sizes[i],) * n + rest
        yield None

    for waste in range(room + 1):
        for chosen in summing(room - waste, len(sizes)):
            if chosen is None or _dominated(chosen, waste, sizes, counts):
                yield None
                continue
            yield waste, chosen
            if chosen == (room,):
                return


def _dominated(chosen: tuple[int, ...], waste: int, sizes: Sequence[int], counts: Mapping[int, int]) -> bool:
    if not waste:
        return False
    pairs = {a + b for i, a in enumerate(chosen) for b in chosen[i + 1:]}
    for low, high in [(1, waste)] + [(x + 1, x + waste) for x in set(chosen)] + [(x, x + waste) for x in pairs]:
        for i in range(bisect_left(sizes, low), bisect_right(sizes, high)):
            if counts[sizes[i]] > chosen.count(sizes[i]):
                return True
    return False


def complete_bins(counts: Mapping[int, int], capacity: int = CAPACITY, visits: int = VISITS) -> Packing:
    """A packing of ``counts`` pieces by length into as few sequences as the search finds.

    Where a filling can be repeated many times, half of them are taken at once; with few
    pieces left every sequence is decided by itself, and the search is exhaustive if
    ``visits`` allows. It ends at once at a packing that meets the lower bound.
    """
    counts = {size: n for size, n in counts.items() if n}
    total = sum(size * n for size, n in counts.items())
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    bound = max(-(-total // capacity), sum(n for size, n in counts.items() if 2 * size > capacity))
    path: list[tuple[tuple[int, ...], int, int]] = []
    waste, choices, left = 0, [], sum(counts.values())

    def options() -> Iterator[tuple[int, tuple[int, ...]] | None]:
        # All open sequences share ``counts``, which is back in its old state whenever the search returns to one of them.
        largest = max(size for size, n in counts.items() if n)
        counts[largest] -= 1
        for found in fillings(counts, capacity - largest):
            counts[largest] += 1
            yield found and (found[0], (largest, *found[1]))
            counts[largest] -= 1
        counts[largest] += 1

    if fewest > bound:
        choices.append(options())
    while choices and visits and fewest > bound:
        visits -= 1
        if not (found := next(choices[-1], (None, ()))):
            continue
        lost, held = found
        if lost is not None:
            need = Counter(held)
            copies = max(1, min(counts[size] // k for size, k in need.items()) // 2)
            # Packings with fewer sequences than the best leave this much room unused at most.
            spare = (fewest - 1) * capacity - total - waste
            if lost * copies > spare >= lost:
                copies = spare // lost
            if lost * copies <= spare:
                for size, k in need.items():
                    counts[size] -= k * copies
                path.append((held, copies, lost * copies))
                waste += lost * copies
                left -= copies * len(held)
                if left:
                    choices.append(options())
                    continue
                best, fewest = [(h, n) for h, n, _ in path], sum(n for _, n, _ in path)
            else:  # the other fillings waste no less
                choices.pop()
        else:
            choices.pop()
        if path:
            held, copies, lost = path.pop()
            waste -= lost
            left += copies * len(held)
            for size in held:
                counts[size] += copies
    return best


def places(packing: Packing) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: ``(length, from, to, sequence, offset)`` puts number ``from + i`` of a length
    into sequence ``sequence + i`` at ``offset``."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for held, copies in packing:
        offset = 0
        for size in held:
            rows.append((size, used[size], used[size] + copies, sequence, offset))
            used[size] += copies
            offset += size
        sequence += copies
    return rows


def pack(lengths: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``lengths`` (a staged table with a column ``length`` of 1 to ``capacity``) with the
    ``sequence_id`` and ``offset`` of every row. ``order`` names columns that tell rows apart."""
    counts = {r["length"]: r["n"] for r in lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = places(complete_bins(counts, capacity))
    slots = lengths.sparkSession.createDataFrame(
        rows, "length long, first long, beyond long, sequence long, offset long")
    numbered = ranked(lengths, "length", order, "_number")
    # The slots depend on the number of lengths, not on the number of documents.
    return (numbered.join(F.broadcast(slots), "length").where("_number >= first and _number < beyond")
            .withColumn("sequence_id", F.col("sequence") + F.col("_number") - F.col("first"))
            .drop("first", "beyond", "sequence", "_number"))


def packed_documents(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and offset there."""
    cut = staged(pieces(docs, vocabulary_file, capacity), "pieces")
    return pack(cut, ["doc_id", "piece"], capacity).select(*NAMES, "sequence_id", "offset")


def packed_document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_documents(read_table(spark, sf_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
