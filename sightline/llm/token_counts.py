"""Token counts of whole texts by byte-pair merging, without building token ids.

A word's count is its number of initial symbols less the merges that apply to it. The
merges run over a doubly linked list of symbols with a heap of adjacent pairs: the pair of
the lowest rank, the leftmost of equal ones, merges first.

Defined cases: a null or empty text has no tokens; a special string of the vocabulary
inside a text is one token; repeated rows are counted each.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.tables import read_table

# Words whose counts a task keeps at hand; the table is emptied when it is full.
REMEMBERED = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: the byte's
    own where it is printable in Latin-1, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class WordCounts(dict):
    """Number of tokens by word (lower-case text), worked out at the first use of a word."""

    def __init__(self, merges: list, suffix: str):
        super().__init__()
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.suffix = suffix
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[word] = self.count(word)
        return count

    def count(self, word: str) -> int:
        symbols: list[str | None] = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.suffix
        ranks, size = self.ranks, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(p)) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != pair[0] or j >= size or symbols[j] != pair[1]:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = pair[0] + pair[1], None
            merges += 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (r := ranks.get(p := (symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i, p))
            if (h := before[i]) >= 0 and (r := ranks.get(p := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h, p))
        return size - merges


class TokenCounter:
    """Counts the tokens of texts for a vocabulary file with NFC, white-space and lower-case
    normalisers, a splitting pattern and byte-pair merges with word ends."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or splitter["type"] != "Split" or spec["model"]["type"] != "BPE":
            raise ValueError("the vocabulary file describes another kind of tokenizer")
        self.words = regex.compile(splitter["pattern"]["Regex"]).findall
        special = "|".join(regex.escape(x["content"]) for x in spec["added_tokens"])
        self.special = regex.compile(special) if special else None
        self.counts = WordCounts(spec["model"]["merges"], spec["model"]["end_of_word_suffix"] or "")

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if not text.isascii():
            # Lower-casing goes letter by letter: a capital sigma never takes its word-end form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.counts.__getitem__, self.words(text.lower())))


@lru_cache(1)
def counter(vocabulary: str) -> TokenCounter:
    """One counter per Python worker, so that later tasks find the words of earlier ones."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_file: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text_col`` as ``name`` in place of the text."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, name)]
    texts = docs.select(*others, F.col(text_col))
    schema = texts.drop(text_col).withColumn(name, F.lit(0).cast("long")).schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary).count
        for batch in batches:
            *kept, text = batch.columns
            yield pa.record_batch([*kept, pa.array([count(x.as_py()) for x in text], pa.int64())],
                                  names=schema.names)

    return texts.mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
