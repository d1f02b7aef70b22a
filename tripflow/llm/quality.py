"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

A document is described by a few statistics of its whole text.  Random
Fourier features of the standardised statistics approximate a Gaussian
kernel, so a linear ridge fit on them gives a smooth non-linear score.  The
normal equations are sums over rows: every task sums its own rows and only
those fixed-size sums reach the driver.  Isotonic regression on out-of-fold
scores turns the ridge score into a probability.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import bounded_sample, held_out, read_table, stored

TRAINING_ROWS = 20_000
FEATURES = 256
FOLDS = 5
RIDGE = 1e-2
BANDWIDTH = 3.0
KEEP_SCORE = 0.7
SEED = 17

_SYMBOLS = np.frombuffer(b"#$%&*+<=>@[\\]^_`{}~", np.uint8)
_STOPS = np.frombuffer(b".,;:?'\"()-", np.uint8)
STATISTICS = 16


def text_statistics(text: str | None) -> np.ndarray:
    """Sixteen scale-free statistics of a whole text; all zero for null or empty text."""
    out = np.zeros(STATISTICS)
    if not text:
        return out
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    share = np.bincount(raw, minlength=256) / len(raw)
    words = text.split()
    n = max(1, len(words))
    lines = text.split("\n")
    distinct = len(set(words))
    repeats = sum(map(operator.eq, words, words[1:]))
    upper, lower = share[65:91].sum(), share[97:123].sum()
    out[:] = (
        np.log1p(len(words)) / 4,
        upper / max(upper + lower, 1e-9),
        upper + lower,
        share[48:58].sum(),
        share[128:].sum(),
        np.sqrt(share[_SYMBOLS].sum()),
        np.sqrt(share[ord("|")]),
        np.sqrt(share[ord("!")]),
        share[_STOPS].sum(),
        share[32] + share[9],
        np.sqrt(share[10]),
        np.log1p((len(text) - share[32] * len(raw)) / n),
        distinct / n,
        np.sqrt(repeats / n),
        np.log1p(distinct) / 4,
        len(set(lines)) / len(lines),
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs to score texts; a few hundred kilobytes at most."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps_at: np.ndarray
    steps_to: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw = fourier_features((statistics - self.centre) / self.spread) @ self.weights
        return np.clip(np.interp(raw, self.steps_at, self.steps_to), 0.0, 1.0)


def fourier_features(standardised: np.ndarray) -> np.ndarray:
    """Random cosines whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(SEED)
    directions = rng.standard_normal((standardised.shape[1], FEATURES)) / BANDWIDTH
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(np.clip(standardised, -8, 8) @ directions + phases)
    return np.hstack([waves, np.ones((len(waves), 1))])


def isotonic_steps(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of ``labels`` on ``scores`` by pooling adjacent violators."""
    blocks: list[list[float]] = []  # rows, sum of labels, sum of scores
    order = np.argsort(scores, kind="stable")
    for s, y in zip(scores[order], labels[order], strict=True):
        blocks.append([1.0, float(y), float(s)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    table = np.array(blocks)
    return table[:, 2] / table[:, 0], table[:, 1] / table[:, 0]


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(t).tolist() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "label", "statistics"]
        )


def _solve(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    penalty = RIDGE * np.eye(len(gram))
    penalty[-1, -1] = 1e-9  # the constant is not shrunk
    return np.linalg.solve(gram + penalty, target)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on about ``max_rows`` labelled documents outside the held-out quarter.

    Rows with a null label, and labels without a document, are not used.
    Returns None if no labelled document is left to learn from.
    """
    marked = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    chosen = F.broadcast(bounded_sample(marked, "doc_id", max_rows))  # bounded by max_rows
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.col("label").cast("double").alias("label"), "text")
    sample = stored(rows.mapInArrow(_statistics_rows, "doc_id long, label double, statistics array<double>"), "quality-sample")

    moments = [f(F.col("statistics")[i]) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    found = sample.agg(F.count("*"), *moments).first()
    if not found[0]:
        return None
    centre, spread = np.array(found[1::2], float), np.maximum(np.array(found[2::2], float), 1e-3)
    size = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, target = np.zeros((FOLDS, size, size)), np.zeros((FOLDS, size))
        for batch in batches:
            waves = fourier_features((np.array(batch["statistics"].to_pylist()) - centre) / spread)
            fold, label = np.asarray(batch["doc_id"]) % FOLDS, np.asarray(batch["label"])
            for k in range(FOLDS):
                gram[k] += waves[fold == k].T @ waves[fold == k]
                target[k] += waves[fold == k].T @ label[fold == k]
        yield pa.RecordBatch.from_pydict({"gram": [gram.tobytes()], "target": [target.tobytes()]})

    parts = sample.coalesce(8).mapInArrow(sums, "gram binary, target binary").collect()  # eight fixed-size sums at most
    gram = sum(np.frombuffer(p.gram).reshape(FOLDS, size, size) for p in parts)
    target = sum(np.frombuffer(p.target).reshape(FOLDS, size) for p in parts)
    fold_weights = [_solve(gram.sum(0) - gram[k], target.sum(0) - target[k]) for k in range(FOLDS)]

    held = sample.select("doc_id", "label", "statistics").toPandas()  # bounded by max_rows
    waves = fourier_features((np.stack(held["statistics"]) - centre) / spread)
    fold = held["doc_id"].to_numpy() % FOLDS
    outside = np.choose(fold, [waves @ w for w in fold_weights])
    steps_at, steps_to = isotonic_steps(outside, held["label"].to_numpy())
    return QualityModel(centre, spread, _solve(gram.sum(0), target.sum(0)), steps_at, steps_to)


def with_quality(documents: DataFrame, model: QualityModel | None, column: str = "quality_score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    Null and empty texts are scored from all-zero statistics; without a model
    every document gets 0.5.  A column named like the new one is replaced.
    """
    if model is None:
        return documents.withColumn(column, F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return documents.withColumn(column, score("text"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"))
    scored = with_quality(documents.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
