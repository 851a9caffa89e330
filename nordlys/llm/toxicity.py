"""Toxicity by multiple-instance learning: labels of documents teach scores of sentences.

A toxic document usually has a few toxic sentences, but only whole documents carry a
label. The model gives every word and word start a non-negative strength; a sentence with total strength
``s`` is toxic with probability ``1 - exp(-s)``, and a document is toxic when any sentence
is (noisy-or), with a small chance that the words show nothing (the leak). The strengths
are fitted to the document labels by expectation maximisation: each toxic document shares
its label out among its words in proportion to their present strength, so words that also
stand in clean documents fade. The fitted model then points at the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.llm.samples import held_out, labelled_texts
from nordlys.llm.staging import free_name

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word starts that stand for inflected and compound forms, besides whole words.
_STARTS = (3, 4, 5, 6, 7)

SCORE_TYPE = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Strengths above 0 of words and of word starts (as ``start*``), and the chance ``leak`` (as a strength) of toxicity without them."""

    strengths: dict[str, float]
    leak: float

    def sentences(self, text: str, at_least: float = 0.5) -> list[tuple[int, int, float]]:
        """Start, end and score of every sentence that scores ``at_least``."""
        found = []
        for m in _SENTENCE.finditer(text):
            s = sum(self.strengths.get(w, 0.0) for w in _signs(m[0].lower()))
            if s and (p := 1.0 - float(np.exp(-s))) >= at_least:
                found.append((m.start(), m.end(), p))
        return found

    def score(self, text: str | None) -> float:
        """Chance that the document is toxic, from all its sentences."""
        total = self.leak
        # Most texts show no sign of the model, which one look at the whole text's words tells.
        if text and not self.strengths.keys().isdisjoint(_signs(text.lower())):
            total += sum(self.strengths.get(w, 0.0) * n for w, n in _sentence_counts(text, self.strengths.keys()).items())
        return 1.0 - float(np.exp(-total))


def _signs(text: str) -> set[str]:
    """Words of a text and their starts."""
    words = set(_WORD.findall(text))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) >= n} for n in _STARTS))


def _sentence_counts(text: str, known: Set[str]) -> Counter:
    """In how many sentences of a text each of the known words and word starts stands."""
    return Counter(w for s in _SENTENCE.findall(text.lower()) for w in _signs(s) & known)


def fit_toxicity(texts: Sequence[str], labels: Sequence[int], min_toxic: int = 3, rounds: int = 200) -> ToxicityModel:
    """Fit word strengths to document labels.

    A word takes part when it stands in at least ``min_toxic`` toxic documents and is at
    least twice as common there as in all documents. Without toxic documents the model
    knows no words and scores everything near 0.
    """
    toxic = np.array(labels, dtype=bool)
    base = toxic.mean() if len(toxic) else 0.0
    leak = -np.log1p(-min(0.01, base / 10)) if base else 0.0
    in_toxic = Counter(w for text, y in zip(texts, toxic) if y for w in _signs(text.lower()))
    words = sorted(w for w, n in in_toxic.items() if n >= min_toxic)
    index = {w: i for i, w in enumerate(words)}
    # One entry for each document and word; plain arrays keep a large sample small.
    doc, word, count = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for w, n in _sentence_counts(text, index.keys()).items():
            doc.append(d)
            word.append(index[w])
            count.append(n)
    doc, word, count = (np.array(x, np.int64) for x in (doc, word, count))
    shared = np.array([in_toxic[w] for w in words]) >= 2 * base * np.bincount(word, minlength=len(words))
    if not shared.any():
        return ToxicityModel({}, float(leak))
    doc, word, count = doc[shared[word]], word[shared[word]], count[shared[word]]
    in_sentences = np.bincount(word, count, len(words)) + 0.2  # a fifth of a clean sentence as a prior
    strength = np.full(len(words), 0.1)
    of_toxic = toxic[doc]
    for _ in range(rounds):
        total = leak + np.bincount(doc, strength[word] * count, len(texts))
        share = count / -np.expm1(-total[doc])
        strength = strength * np.bincount(word[of_toxic], share[of_toxic], len(words)) / in_sentences
    return ToxicityModel({w: float(s) for w, s in zip(words, strength) if s >= 0.01}, float(leak))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 3, left_out: int = 1, max_rows: int = 5_000
) -> ToxicityModel:
    """Fit the model on a sample of at most ``max_rows`` labelled documents outside the
    fold ``left_out``; ``labels`` has doc_id and toxic (0/1). An eighth of the sample is set
    aside for toxic documents, so that it has some however rare they are."""
    return fit_toxicity(*labelled_texts(docs, labels, "toxic", folds, left_out, max_rows, max_rows // 8))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: the document's score and the sentences
    (character offsets and score) that reach ``threshold``.

    Every row stays, with all its columns; a column that has the name ``into`` is
    replaced. Null and empty texts have no sentence and score the model's leak.
    """

    @F.pandas_udf(SCORE_TYPE)
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            scores = [model.score(t) for t in batch]
            spans = [model.sentences(t, threshold) if p > threshold / 2 and t else [] for t, p in zip(batch, scores)]
            yield pd.DataFrame({"score": scores, "sentences": spans})

    return docs.withColumn(into, judge("text"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents whose score stays below ``threshold``, with their columns unchanged."""
    name = free_name(docs, "toxicity")
    return score_toxicity(docs, model, threshold, name).where(F.col(name)["score"] < threshold).select(*docs.columns)


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score, predicted and the offending sentences of every document."""
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs.select("doc_id", "text"), model, threshold)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= threshold).cast("int").alias("predicted"),
        F.col("toxicity.sentences").alias("sentences"),
    )
