"""Token ids, packing, entropy coding and token files."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nordlys.llm.packing import Lengths, fill_patterns, pack_documents, plan_packing
from nordlys.llm.rans import CHECKPOINT, LANES, Decoder, encode, make_table
from nordlys.llm.token_files import read_token_files, write_token_files
from nordlys.llm.tokenizing import cached_tokenizer, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Made-up rows: null, empty, long, repeated and unusual texts.
DOCS = [
    (1, "a b c"), (2, None), (3, ""), (4, "word " * 9000), (5, "Ünïcode  and\ttabs\n\n x"), (5, "same id"),
    (6, "a b c"), (6, "a b c"), (None, "no id"), (7, "<|endoftext|> x"), (2**60 + 1, "large id"),
]


def _library_ids(name: str, text: str | None) -> bytes:
    ids = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab É'sßİ.,!_1 \n\t\x1c\xa0ﬁΣ́"), max_size=30))
def test_cached_ids_equal_the_library(name, text):
    assert cached_tokenizer(tokenizer_file(name)).ids(text) == _library_ids(name, text)


@pytest.mark.parametrize("n", [0, 1, LANES - 1, LANES + 1, 3 * LANES * CHECKPOINT + 5])
def test_entropy_coding_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint32)
    table = make_table(ids if n else np.arange(3))
    block = encode(ids, table)
    assert (Decoder(table).decode(block) == ids).all()
    if n > 2 * LANES * CHECKPOINT:
        assert (Decoder(table).decode(block, 2) == ids[2 * LANES * CHECKPOINT :]).all()
        with pytest.raises(ValueError):
            Decoder(table).decode(block._replace(crc32=block.crc32 ^ 1))  # made-up damage


def test_token_files_hold_every_document_in_order(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="nordlys-tokens-"), "files")
    write_token_files(docs, path, tokenizer_file(FILES[0]))
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 4, 5, 5, 6, 6, 7, 2**60 + 1]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    want = sorted((repr(i), _library_ids(FILES[0], t) + b"\0\0\0\0") for i, t in DOCS)
    assert sorted((repr(r.doc_id), np.array(r.ids, "<u4").tobytes()) for r in got) == want
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)


@pytest.mark.parametrize("mean, by_patterns", [(6.0, 0.3), (6.6, 0.7)])
def test_plan_uses_every_length_once_and_wastes_little(mean, by_patterns):
    draw = np.random.default_rng(3)
    lengths = np.minimum(4096, draw.lognormal(mean, 1, 20_000).astype(int) + 1)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = plan_packing(counts, 4096)
    used: dict[int, int] = {}
    for pattern, n in plan:
        assert sum(pattern) <= 4096
        for length in pattern:
            used[length] = used.get(length, 0) + n
    assert used == counts
    assert sum(n for _, n in plan) <= -(-lengths.sum() // 4096) * 1.005 + 1
    left = Lengths(counts)
    fill_patterns(left, 4096, 2)
    assert sum(left.left.values()) < len(lengths) * (1 - by_patterns)


def test_packing_keeps_every_piece_without_gaps(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    got = pack_documents(docs, tokenizer_file(FILES[1])).collect()
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert sum(n for _, n in pieces) <= 4096
    assert [(r.piece, r.length) for r in sorted(got, key=lambda r: r.piece) if r.doc_id == 4] == [(0, 4096), (1, 4096), (2, 809)]
    whole = sorted((repr(i), zlib.crc32(_library_ids(FILES[1], t) + b"\1\0\0\0")) for i, t in DOCS if i != 4)
    assert sorted((repr(r.doc_id), r.ids_crc32) for r in got if r.doc_id != 4) == whole


def test_no_documents_make_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file(FILES[1])).count() == 0
    path = os.path.join(tempfile.mkdtemp(prefix="nordlys-tokens-"), "files")
    write_token_files(docs, path, tokenizer_file(FILES[0]))
    assert read_token_files(spark, path).count() == 0
