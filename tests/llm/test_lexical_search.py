"""Ranked search against scoring every document with plain Python."""

from __future__ import annotations

import math
import random
import re

import pytest

from nordlys.llm import lexical_search
from nordlys.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    cut = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    documents, size = sum(bool(t) for _, t in cut), sum(len(t) for _, t in cut)
    out = []
    for item_id, text in items:
        wanted = sorted(set(TERM.findall((text or "").translate(LOWER))))
        holding = {w: sum(w in t for _, t in cut) for w in wanted}
        found = []
        for doc_id, words in cut:
            score = 0
            for w in wanted:
                if tf := words.count(w):
                    m = 10 + 90 * len(words) * documents // size
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, n + 1, None if null else i, -s) for n, (s, null, i) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("stages, pass_terms, bundle", [(3, 1_000_000, 256), (1, 1_000_000, 2), (4, 9, 3)])
def test_search_equals_scoring_every_document(spark, monkeypatch, stages, pass_terms, bundle):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 16)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle)
    draw = random.Random(stages)
    # Made-up words of very different frequency, with capitals, marks and letters beyond ASCII.
    words = ["the"] * 30 + ["Fox", "fox", "ÄITI", "äiti", "x-1", "dog's", "日本", "a_b"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(1, 30)))) for i in range(90)]
    docs += [(90, None), (91, ""), (None, "fox w1 w2"), (2**60 + 1, "fox w1 w2"), (5, "fox w1 w2"), (5, "fox w1 w2"), (93, "the " * 5000)]
    items = [(i, " ".join(draw.choice(words) for _ in range(4))) for i in range(7)] + [(7, None), (8, "..."), (None, "fox"), (1, "fox")]
    got = search(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string").repartition(3),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, score int"),
        5,
        stages,
        pass_terms,
    )
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(docs, items, 5)


def test_no_documents_or_items_find_nothing(spark):
    docs = spark.createDataFrame([(1, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
