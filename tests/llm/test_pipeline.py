"""Each stage of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as C

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bcdfgh')}{draw.choice('aeiou')}{draw.randrange(50)}" for _ in range(n))


@pytest.fixture
def documents(spark):
    def make(texts: list[tuple[int | None, str | None]]):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)

    return make


def test_toxic_documents_go(spark, documents, tmp_path):
    texts = [(i, _words(i, 20) + (" You vile fool." if i % 5 == 0 else ".")) for i in range(200)]
    docs = documents([*texts, (200, None), (201, "")])
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = C.remove_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(202) if i % 5 or i == 200]


def test_repeated_lines_go_and_empty_documents_with_them(spark, documents):
    passage = _words(1)
    docs = documents([(1, f"a b\n{passage}"), (2, f"{passage}\nc d"), (3, passage), (4, None), (5, "a b")])
    got = {r.doc_id: (r.text, r.n_chars) for r in C.remove_repeated_lines(spark, docs, "").collect()}
    assert got == {1: (f"a b\n{passage}", len(passage) + 4), 2: ("c d", 3), 4: (None, 0), 5: ("a b", 3)}


def test_one_of_each_group_of_near_duplicates_stays(spark, documents):
    text, other = _words(2), _words(3)
    docs = documents([(1, text), (2, text + " more"), (2, other), (3, text), (3, text), (None, text), (None, _words(4)), (5, None), (6, "")]).coalesce(1)
    got = sorted((repr(r.doc_id), r.text) for r in C.remove_near_duplicates(spark, docs, "").collect())
    assert got == sorted([("1", text), ("2", other), ("None", _words(4)), ("5", None), ("6", "")], key=lambda r: (r[0], r[1] or ""))


def test_mixed_and_packed_documents_are_those_of_the_input(spark, documents):
    docs = documents([(i, _words(i, 10 + i)) for i in range(40)] + [(40, None)])
    mixed = C.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    known = {tuple(r) for r in docs.collect()}
    assert known >= {tuple(r) for r in mixed.collect()} != set()
    pieces = C.pack_sequences(spark, docs, "").collect()
    assert sorted(r.doc_id for r in pieces) == list(range(41))
