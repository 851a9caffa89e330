"""The prefix trie of made-up conversations against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from nordlys.llm.conversation_trie import conversation_trie, endings_digest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(own), len(path), parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(out, key=repr)


def _found(turns, conversations=None) -> list[tuple]:
    trie = conversation_trie(turns, conversations)
    digests = {r.node: r.ends_sha256 for r in endings_digest(trie.endings).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "node"]
    return sorted(((*r[:-1], digests.get(r.node, nothing)) for r in trie.nodes.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("few", [0, 60, 1_000])
def test_trie_equals_plain_python(spark, monkeypatch, few):
    monkeypatch.setattr("nordlys.llm.conversation_trie._FEW_LONG", few)
    monkeypatch.setattr("nordlys.llm.conversation_trie._MANY_CHILDREN", 5)
    monkeypatch.setattr("nordlys.llm.conversation_trie._TEXT_BYTES", 60)
    draw = random.Random(5)
    # Made-up chat turns, few enough for many shared openings.
    says = [("user", "hi there"), ("user", ""), ("bot", "a b c"), ("bot", "hi there"), ("", "x")]
    made = {i: [draw.choice(says[:3] if d < 2 else says) for d in range(draw.randrange(6))] for i in range(150)}
    made |= {i: [("user", "same"), ("bot", "conversation " * 50)] for i in range(1000, 1040)}
    rows = [(c, None if n == 0 else n, r or None, t or None, "x") for c, turns in made.items() for n, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert _found(turns, ids) == expected_trie(made)


def test_no_conversations_have_no_trie(spark):
    assert _found(spark.createDataFrame([], "conv_id long, turn int, role string, text string")) == []
