"""Text quality by pairwise ranking (Bradley-Terry).

Every preference pair holds a good and a bad document; the chance that the first wins is
the logistic function of the difference of their scores. A score is a weighted sum of
traits of the whole text (shares of marks and capitals, repeated words and lines, word
length), and the weights are fitted by logistic loss on the differences of all pairs. The
threshold between keeping and rejecting is a quantile of the training scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.llm.samples import held_out, training_labels
from nordlys.llm.staging import Workspace

# Pairs are added up by scores rounded to this step, up to so many steps from zero.
_STEP, _STEPS = 0.1, 500

_BYTE_GROUPS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",",
    b"!?",
    b"|",
    b"$%&*#@~^+=<>_/\\",
    b"\"'()[]{}-:;",
    b" ",
    b"\n",
]


def text_traits(text: str | None) -> np.ndarray:
    """Traits of a whole text, each about 0 to 1; null and empty texts have zeros only."""
    data = (text or "").encode("utf-8", "replace")
    words = (text or "").split()
    if not words:
        return np.zeros(len(_BYTE_GROUPS) + 6)
    lines = [x for x in text.split("\n") if x]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[list(g)].sum() / len(data) for g in _BYTE_GROUPS]
    shares += [
        counts[128:].sum() / len(data),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(words)) / len(words),
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, len(data) / len(words) / 40),
    ]
    return np.append(np.sqrt(shares), np.log1p(len(words)) / 12)


@dataclass(frozen=True)
class QualityModel:
    """Trait weights; ``threshold`` is the raw score that maps to ``cut``."""

    mean: np.ndarray
    weights: np.ndarray
    threshold: float
    cut: float

    def score(self, traits: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of a matrix of traits; good texts reach ``cut``."""
        raw = (traits - self.mean) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + np.log(self.cut / (1 - self.cut)), -500, 500)))


def _sums_by_score(
    traits: np.ndarray, good: np.ndarray, mean: np.ndarray, spread: np.ndarray, w: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the texts of each kind (1: good) and step of the score: their number, scaled
    traits and products of every two traits. The keys are twice the step plus the kind."""
    x = (traits - mean) / spread
    key = 2 * np.clip(np.round(x @ w / _STEP), -_STEPS, _STEPS).astype(np.int64) + good
    order = np.argsort(key, kind="stable")
    key, x = key[order], x[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return key[starts], np.add.reduceat(np.column_stack([np.ones(len(x)), x, products]), starts)


def _fit(sums: Callable, quantile: Callable, penalty: float, cut: float) -> QualityModel:
    """Fit the ranking on every pair of a good and a bad text by Newton steps.

    Texts of one kind whose scores are equal to a step are taken together, so a pass over the
    texts is enough to add up all pairs. ``sums`` makes such a pass for a mean, spread and
    weights (:func:`_sums_by_score`), and ``quantile`` finds one of the resulting scores.
    """
    size = len(text_traits(None))
    w = np.zeros(size)
    key, total = sums(w, np.ones(size), w)
    if len({k % 2 for k in key}) < 2:
        return QualityModel(np.zeros(size), w, 0.0, cut)
    number, first, second = total[:, 0].sum(), total[:, 1 : size + 1].sum(0), total[:, size + 1 :].sum(0).reshape(size, size)
    share = total[key % 2 == 1, 0].sum() / number
    mean = first / number
    spread = np.sqrt(np.maximum(second.diagonal() / number - mean**2, 0)) + 1e-6
    for _ in range(25):
        key, total = sums(mean, spread, w)
        (n, x, xx), (m, y, yy) = (
            (part[:, 0], part[:, 1 : size + 1], part[:, size + 1 :])
            for part in (t / t[:, 0].sum() for t in (total[key % 2 == 1], total[key % 2 == 0]))
        )
        # The chance that the good text wins, for every two groups.
        p = 1 / (1 + np.exp(-np.clip((x @ w / n)[:, None] - (y @ w / m)[None, :], -50, 50)))
        q, v = 1 - p, p * (1 - p)
        slope = (q @ m) @ x - (n @ q) @ y - penalty * w
        cross = x.T @ v @ y
        curve = ((v @ m) @ xx + (n @ v) @ yy).reshape(size, size) - cross - cross.T + penalty * np.eye(size)
        step = np.linalg.solve(curve, slope)
        w = w + step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, w / spread, quantile(mean, w / spread, 1 - share), cut)


def fit_quality(texts: Sequence[str], labels: Sequence[int], penalty: float = 1e-3, cut: float = 0.7) -> QualityModel:
    """Fit the ranking on all pairs of good and bad ``texts``.

    The threshold is the quantile of the training scores at the share of bad documents.
    With one kind of label only there are no pairs; every text then scores ``cut``.
    """
    traits = np.array([text_traits(t) for t in texts]).reshape(len(texts), -1)
    good = np.array(labels, dtype=np.int64)
    return _fit(
        lambda mean, spread, w: _sums_by_score(traits, good, mean, spread, w),
        lambda mean, weights, share: float(np.quantile((traits - mean) @ weights, share)),
        penalty,
        cut,
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 4, left_out: int = 2, penalty: float = 1e-3, cut: float = 0.7
) -> QualityModel:
    """Fit the model, as :func:`fit_quality` does, on every labelled document outside the fold
    ``left_out``; ``labels`` has doc_id and quality (0/1). Documents without a text are left out.

    The traits of the texts are written once; each step of the fit is a pass over them, of
    which only sums reach Spark's driver.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_traits(t) for t in texts])

    space = Workspace(docs.sparkSession, "quality")
    known = training_labels(labels, "quality", folds, left_out)
    texts = docs.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id"), folds, left_out))
    rows = space.save(texts.select("doc_id", measure("text").alias("traits")).join(known, "doc_id").select("label", "traits"), "traits")

    def sums(mean: np.ndarray, spread: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    key, total = _sums_by_score(np.stack(batch["traits"]), batch["label"].to_numpy(np.int64), mean, spread, w)
                    yield pd.DataFrame({"key": key, "total": list(total)})

        parts = rows.mapInPandas(add, "key long, total array<double>").withColumn("total", array_to_vector("total"))
        found = parts.groupBy("key").agg(Summarizer.sum(F.col("total")).alias("total")).orderBy("key").collect()
        return np.array([r.key for r in found], np.int64), np.array([r.total.toArray() for r in found])

    def quantile(mean: np.ndarray, weights: np.ndarray, share: float) -> float:
        @F.pandas_udf("double")
        def raw(traits: pd.Series) -> pd.Series:
            return pd.Series((np.stack(traits) - mean) @ weights)

        scores = rows.select(raw("traits").alias("score"))
        # Half a row less keeps the rank from being rounded up to the next row.
        low = scores.select(F.percentile_approx("score", max(0.0, float(share) - 0.5 / rows.count()), 1_000_000)).first()[0]
        high = scores.where(F.col("score") > low).agg(F.min("score")).first()[0]
        # Between two rows, as numpy does, so that the last bad text does not pass as good.
        return low if high is None else low + (high - low) * (1 - share)

    model = _fit(sums, quantile, penalty, cut)
    space.drop("traits")
    return model


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score") -> DataFrame:
    """``docs`` with the score of every text in column ``into``, which it replaces.

    Every row stays. Null and empty texts are scored by their all-zero traits.
    """

    @F.pandas_udf("double")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            traits = np.array([text_traits(t) for t in batch]).reshape(len(batch), -1)
            yield pd.Series(model.score(traits))

    return docs.withColumn(into, judge("text"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) of every document."""
    model = train_quality(docs, labels)
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= model.cut).cast("int").alias("predicted"),
    )
