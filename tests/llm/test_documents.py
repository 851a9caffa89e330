"""Line deduplication, near duplicates, mixing, fingerprints, nearest vectors, classifiers and URLs,
against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from nordlys.llm.common_keys import join_counted
from nordlys.llm.fingerprints import fingerprint_documents, likeness, sketch, splice
from nordlys.llm.line_dedup import delete_repeated_lines
from nordlys.llm.mixing import deal_quotas, hypergeometric, mix_report, mix_sources
from nordlys.llm.quality import fit_quality, text_traits, train_quality
from nordlys.llm.samples import labelled_texts
from nordlys.llm.shingle_join import _tiles, similar_documents
from nordlys.llm.staging import Workspace
from nordlys.llm.toxicity import drop_toxic, fit_toxicity
from nordlys.llm.url_filter import Rule, UrlFilter, url_verdict
from nordlys.llm.vector_search import nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _without_repeats(texts: list[str | None], min_words: int) -> list[str | None]:
    """Deletes lines of every run with enough words that also starts earlier."""
    seen, out = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        full = [i for i, x in enumerate(lines) if WORD.search(x)]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[i] for i in full[a : b + 1])
                if sum(len(WORD.findall(x)) for x in run) >= min_words:
                    if run in seen:
                        gone.update(range(full[a], full[b] + 1))
                    seen.add(run)
        out.append(None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


@pytest.fixture(params=[1_000, 2], ids=["few-copies", "common-keys"])
def common_rows(request, monkeypatch):
    """Also tries the way that keys with very many rows take, from three rows on."""
    monkeypatch.setattr("nordlys.llm.common_keys.COMMON_ROWS", request.param)


def test_counted_join_keeps_all_matches(spark, common_rows):
    rows = spark.createDataFrame([(k, i) for k, n in ((1, 9), (2, 1), (3, 2), (None, 4), (7, 3)) for i in range(n)], "k int, i int")
    lookup = spark.createDataFrame([(1, 9, "a"), (2, 1, "b"), (3, 2, "c"), (8, 5, "d")], "k int, n long, name string")
    got = sorted(tuple(r) for r in join_counted(rows, lookup, ["k"], "n").collect())
    assert got == sorted((k, i, name) for k, n, name in ((1, 9, "a"), (2, 1, "b"), (3, 2, "c")) for i in range(n))
    assert join_counted(rows, lookup.limit(0), ["k"], "n").count() == 0


def test_sample_sets_rows_aside_for_a_rare_label(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(900)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 100 == 0).cast("int").alias("bad"))
    texts, marks = labelled_texts(docs, labels, "bad", 3, 1, max_rows=40, rare_rows=10)
    training = {i for i in range(0, 900, 100) if zlib.crc32(str(i).encode()) % 3 != 1}
    assert {t for t, y in zip(texts, marks) if y} == {f"text {i}" for i in training}
    assert 30 <= len(texts) <= 40 and len(set(texts)) == len(texts)
    assert len(labelled_texts(docs, labels, "bad", 3, 1, max_rows=40)[0]) == 40


def test_repeated_lines_match_brute_force(spark, common_rows):
    draw = random.Random(4)
    pool = ["a b c", "d", "e f", "g h i j", "k l", "", "m n o p q r s"]
    texts = ["\n".join(draw.choice(pool) for _ in range(draw.randrange(9))) for _ in range(40)] + [None, "", texts_long()]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string, rank int")
    got = {r.doc_id: (r.text, r.cuts, r["rank"]) for r in delete_repeated_lines(docs, min_words=6).collect()}
    assert got == {i: (t, "x", 1) for i, t in enumerate(_without_repeats(texts, 6))}
    assert delete_repeated_lines(docs.limit(0)).count() == 0


def texts_long() -> str:
    return "\n".join(f"line {i} of many" for i in range(300))


def test_similar_documents_match_brute_force(spark, common_rows):
    draw = random.Random(2)
    base = [[draw.choice("abcdefghijkl") + str(draw.randrange(40)) for _ in range(60)] for _ in range(5)]
    texts = [None, "", " ", "One two", "one TWO", "one"]
    for words in base:
        for _ in range(12):
            changed = list(words)
            for _ in range(draw.randrange(3)):
                changed[draw.randrange(60)] = "new" + str(draw.randrange(99))
            texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words=4, percent=85).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert similar_documents(docs.limit(0)).count() == 0


def test_rows_that_repeat_a_doc_id_share_their_links(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    docs = spark.createDataFrame([(1, two), (5, one), (5, two), (7, one), (None, one), (9, "alone")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in similar_documents(docs).collect())
    assert got == [(0, 1), (1, 1), (5, 1), (5, 1), (7, 1), (9, 9)]


def test_sets_meet_only_at_early_shingles(spark):
    # Two sets of 100 with only a late shingle in common cannot be similar; the others may be.
    prefixes = [[100 * i + j for j in range(16)] for i in range(4)]
    prefixes[0][12] = prefixes[1][12] = -1
    prefixes[2][2] = prefixes[3][12] = -2
    sketches = spark.createDataFrame([(i, 100, p) for i, p in enumerate(prefixes)], "doc_id long, n int, prefix array<long>")
    assert {r.doc_id for r in _tiles(sketches, 85, Workspace(spark, "test-tiles")).collect()} == {2, 3}


def test_mix_reaches_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "b", "b", "b", None]), draw.randrange(1, 60), "x") for i in range(3000)] + [(9999, "a", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, mix string")
    taken = mix_sources(docs, F.col("size"), block_words=500, shard_blocks=8).select("doc_id", "source", "mix.*")
    got = taken.groupBy("source").agg(F.sum("size").alias("n"), F.max("target").alias("t"), F.max("source_size").alias("s")).collect()
    total = sum(r[2] for r in rows)
    assert abs(sum(r.t for r in got) - 1.5 * total) < 1
    assert all(abs(r.n - r.t) <= 5 and r.t <= 2 * r.s for r in got)
    assert taken.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert taken.select("shard").distinct().count() > 10
    assert mix_sources(docs.limit(0), F.col("size")).count() == 0


def test_quota_tree_keeps_totals_and_draws_are_hypergeometric(spark):
    root = spark.createDataFrame([([500, 30, 0, 7],)], "quotas array<long>")
    shards = [r.quotas for r in deal_quotas(root, 7, 1, Workspace(spark, "test")).collect()]
    assert len(shards) == 7 and np.sum(shards, axis=0).tolist() == [500, 30, 0, 7]
    sizes = np.sum(shards, axis=1)
    assert sizes.max() - sizes.min() <= 3
    draws = spark.range(4000).select(hypergeometric(F.lit(30), F.lit(70), F.lit(20), F.col("id") / 4000).alias("x"))
    mean, spread = draws.agg(F.avg("x"), F.var_samp("x")).first()
    assert abs(mean - 6) < 0.01 and abs(spread - 20 * 0.3 * 0.7 * 80 / 99) < 0.02


def test_fingerprints(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice("abcde ") for _ in range(3000)) for _ in range(3)]
    prints = sketch([texts[0], texts[0], "xy" + texts[0], texts[1], "", None, "aaaa", "a"])
    assert (prints[0] == prints[1]).all()
    near = likeness(prints[[0, 0, 4, 4]], prints[[2, 3, 5, 6]])
    assert near[0] > 0.9 and near[1] < 0.2 and near[2] == 1 and near[3] == 0
    rows = [(7, texts[0]), (3, texts[1]), (5, None), (9, "é"), (None, "x")]
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5].n_chars == 0 and got[9].n_chars == 1 and len(got) == 5
    edited = splice(texts[0], "é")
    assert bytes.fromhex(got[7].edited_fingerprint) == sketch([edited]).astype(">u2").tobytes()


def test_fingerprints_compare_with_edited_and_next_texts(spark):
    draw = random.Random(2)
    rows = [(i, "".join(draw.choice("abé日 ") for _ in range(draw.randrange(900)))) for i in range(40)] + [(None, "first"), (2**60 + 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, changed, near = (sketch([t]) for t in (text, edited, following))
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[doc_id].near_edited, got[doc_id].near_next) == (likeness(own, changed)[0], likeness(own, near)[0])


def test_mix_report_of_empty_sources_and_repeated_rows(spark):
    # Made-up sizes: a source without words, three equal rows, and one source per remaining row.
    rows = [(1, "a", 0), (2, "a", 0), (3, "b", 10), (3, "b", 10), (3, "b", 10), (4, None, 7), (2**60 + 1, "c", 50), (None, "c", 5)]
    got = mix_report(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert sorted((repr(r.doc_id), r.size) for r in got) == sorted((repr(i), n) for i, _, n in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    for r in got:
        near = sum(x.taken for x in got if x.source_size == r.source_size)
        assert abs(near - r.target) <= 50
    assert {r.target for r in got if r.doc_id in (1, 2)} == {0}


@pytest.mark.parametrize("block", [2048, 64])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("nordlys.llm.vector_search._BLOCK", block)
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 9)).round(1)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, float("nan")]), (402, [None] * 9)]
    got = nearest_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 20 == 0, k=7).collect()
    whole = np.floor(64 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_toxicity_learns_words_from_document_labels(spark):
    draw = random.Random(3)
    clean = [" ".join(draw.choice(["sun", "rain", "wind", "snow"]) for _ in range(20)) + "." for _ in range(200)]
    texts = [t + (" You fool." if i % 5 == 0 else "") for i, t in enumerate(clean)]
    model = fit_toxicity(texts, [int(i % 5 == 0) for i in range(200)])
    assert model.score("Rain and wind. Such a fool!") > 0.7 > model.score(clean[0]) and model.score(None) < 0.1
    assert [("Rain. Such a fool!")[a:b] for a, b, _ in model.sentences("Rain. Such a fool!")] == [" Such a fool"]
    docs = spark.createDataFrame([(1, "a fool", 1), (2, "sun", 1), (3, None, 1)], "doc_id long, text string, toxicity int")
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect()) == [2, 3]
    assert fit_toxicity([], []).score("x") == 0


def test_quality_ranks_held_out_texts():
    draw = random.Random(3)
    good = ["It was " + " ".join(draw.choice(["sun", "rain", "wind"]) + "y" * draw.randrange(3) for _ in range(30)) + "." for _ in range(120)]
    bad = [t.upper() + "!!" for t in good]
    model = fit_quality(good[:80] + bad[:80], [1] * 80 + [0] * 80)
    scores = model.score(np.array([text_traits(t) for t in good[80:] + bad[80:]]))
    assert scores[:40].min() > scores[40:].max() and (scores[:40] >= 0.7).mean() > 0.9
    assert fit_quality(["a"], [1]).score(text_traits(None)) == 0.7


def test_quality_learns_from_every_labelled_document(spark):
    draw = random.Random(5)
    # Made-up texts: among many plain ones, every bad one is in capitals or ends in marks.
    rows = [(i, " ".join(draw.choice(["Sun", "rain", "wind"]) for _ in range(9)), int(i % 3 > 0)) for i in range(12_000)]
    rows = [(i, t if good else t.upper() if i % 2 else t + "!!", good) for i, t, good in rows]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(-1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows] + [(-1, 1)], "doc_id long, quality int")
    seen = [(t, good) for i, t, good in rows if zlib.crc32(str(i).encode()) % 2 != 1]
    model, whole = train_quality(docs, labels, 2, 1), fit_quality(*zip(*seen))
    assert np.allclose(model.mean, np.mean([text_traits(t) for t, _ in seen], axis=0))
    assert np.allclose(model.weights, whole.weights, atol=1e-3, rtol=1e-3)
    assert abs(model.threshold - whole.threshold) < 1e-3
    more = train_quality(docs, labels.where("doc_id < 11990"), 2, 1)
    assert not np.array_equal(model.mean, more.mean)


def test_url_rules_and_terms(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("allow", "casino.com", "/ok")]
    urls = {
        "http://A.example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en?x": ("example.org", "/en", "org/", "allow"),
        "http://casino.com/ok": ("casino.com", "/ok", "casino.com/ok", "allow"),
        "http://casino.com": ("casino.com", "", None, "block"),
        "http://alphabets.net/free": ("alphabets.net", "/free", None, "allow"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: tuple(r.v)[:4] for r in rows.select("url", url_verdict("url", rules).alias("v")).collect()}
    assert got == urls
    assert UrlFilter([], {}, 1).judge("http://x.y")[3] == "allow"
