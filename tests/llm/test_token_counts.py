from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from sightline.llm import token_counts as tc


def test_counts_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(4)
    letters = "aAbİΣσς é̈'s ’ß ​\u0085١2½Ⅷ日本🙂 Ω\x00\t the!!??ǅ가K"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 15))) for _ in range(1500)]
    texts += ["<|endoftext|>", "a<|startoftext|><|endoftext|>B", "x" * 30_000, "It's   the\nEND"]
    rows = [(i, t, "kept") for i, t in enumerate([None, *texts, texts[0]])]
    found = tc.token_counts(spark.createDataFrame(rows, "doc_id long, text string, words string"), path)
    assert found.columns == ["doc_id", "words", "n_tokens"]
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows}
    assert {r["doc_id"]: r["n_tokens"] for r in found.collect()} == want
