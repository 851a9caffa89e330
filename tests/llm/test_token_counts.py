"""Token counts of whole and cut texts against the tokenizers library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from nordlys.llm.token_counts import count_tokens
from nordlys.llm.tokenizing import tokenizer_file

FILE = "byte_bpe_50k.json"


def _expected(rows: list[tuple], limit: int) -> list[tuple]:
    library = Tokenizer.from_file(tokenizer_file(FILE))
    counts = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    return sorted(((*c, c[2] > limit) for c in counts), key=repr)


@pytest.mark.parametrize("piece, overlap", [(64, 16), (40, 6), (1 << 15, 256)])
def test_counts_equal_the_library(spark, piece, overlap):
    draw = random.Random(piece)
    # Made-up texts: words, marks, white space, special strings and letters without any gap.
    bits = ["word", " ", "  ", "\n", "don't", "'s", "é", "日本語、", "<|endoftext|>", "12345", "...", "\t", "🙂", "İx", "\x1c"]
    rows = [(i, "".join(draw.choice(bits) for _ in range(draw.randrange(400))), "x") for i in range(60)]
    rows += [(60, None, "x"), (61, "", None), (None, "no id " * 40, "x"), (2**60 + 1, "a" * 3000, "x"), (63, "b c " * 90, "x"), (63, "b c " * 90, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = count_tokens(docs, tokenizer_file(FILE), 20, piece, overlap).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(rows, 20)


def test_no_texts_give_no_counts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, tokenizer_file(FILE), 20).collect() == []
