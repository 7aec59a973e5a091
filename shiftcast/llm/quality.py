"""Text quality scores: kernel ridge regression on document statistics, calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.grouping import saved

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
MOST_LABELS = 200_000
PARTS = 16

#: Kinds of bytes whose shares of a text are statistics: upper case, lower case, digits, white
#: space, sentence marks, other marks, and bytes of letters beyond ASCII.
BYTE_KINDS = np.full(256, 5)
for _kind, _members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\r\n", ".,;:'\"()-?")):
    BYTE_KINDS[list(_members.encode())] = _kind
BYTE_KINDS[128:] = 6


def text_statistics(text: str | None) -> np.ndarray:
    """Length, shares of byte kinds, word and line lengths, and
    the shares of distinct words, distinct lines and immediately repeated words of a whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.bincount(BYTE_KINDS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=7) / max(1, len(raw))
    words, lines = raw.split(), raw.splitlines()
    marks = raw.count(b"!") + raw.count(b"|"), raw.count(b"<") + raw.count(b"{") + raw.count(b"http")
    return np.array(
        [
            np.log1p(len(raw)),
            *kinds,
            len(raw) / (1 + len(words)),
            len(set(words)) / max(1, len(words)) * np.log1p(len(words)),
            len(set(lines)) / max(1, len(lines)),
            np.log1p(len(raw) / max(1, len(lines))),
            *(m / (1 + len(words)) for m in marks),
            sum(map(eq, words, words[1:])) / (1 + len(words)),
        ],
        np.float32,
    )


STATISTICS = len(text_statistics(""))


def statistics(text) -> F.Column:
    """The statistics of a text column."""

    @F.pandas_udf("array<float>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return of(text)


class Kernel:
    """Random cosine features whose inner products approximate a Gaussian kernel on scaled statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 0, spread, 1.0)
        self.waves = random.normal(0, 1 / KERNEL_WIDTH, (len(mean), FOURIER_FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)

    def features(self, stats: pd.Series) -> np.ndarray:
        scaled = np.clip((np.stack(stats.to_numpy()).astype(float) - self.mean) / self.spread, -10, 10)
        return np.column_stack([np.ones(len(scaled)), np.sqrt(2 / FOURIER_FEATURES) * np.cos(scaled @ self.waves + self.phases)])


class QualityModel:
    """Scores statistics between 0 and 1: ridge scores read off a monotone curve."""

    def __init__(self, kernel: Kernel, weights: np.ndarray, at: np.ndarray, share: np.ndarray):
        self.kernel, self.weights, self.at, self.share = kernel, weights, at, share

    def raw(self, stats: pd.Series) -> np.ndarray:
        return np.round(self.kernel.features(stats) @ self.weights, 3)

    def score(self, stats: pd.Series) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.at, self.share), 0, 1)


def fold(doc_id) -> F.Column:
    """0, 1 or 2 by the doc_id's CRC-32; rows of fold 1 are never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3, F.lit(0))


def fit_quality(rows: DataFrame, most_labels: int = MOST_LABELS) -> QualityModel:
    """Learn from ``rows(doc_id, stats, quality)`` with quality 0 or 1.

    Fold 0 fits the ridge scores from normal equations that each task sums over its
    rows; fold 2 fits the curve.  Beyond ``most_labels`` labelled rows, a sample of
    about that many, chosen by hash, is used.  Without labels all texts score 0.5.
    """
    rows = rows.where("quality is not null and doc_id is not null").where(fold(F.col("doc_id")) != 1)
    count = rows.count()
    sample = saved(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, count))) < most_labels).repartition(PARTS, "doc_id"))
    learned, checked = sample.where(fold(F.col("doc_id")) == 0), sample.where(fold(F.col("doc_id")) == 2)
    each = [F.col("stats")[i].cast("double") for i in range(STATISTICS)]
    sums = learned.agg(*[F.avg(x) for x in each], *[F.stddev_pop(x) for x in each]).first()
    moments = np.array([x or 0.0 for x in sums])
    kernel = Kernel(moments[:STATISTICS], moments[STATISTICS:])

    def equations(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for part in parts:
            if len(part):
                x = kernel.features(part["stats"])
                total += x.T @ np.column_stack([x, part["quality"].to_numpy(float)])
        yield pd.DataFrame({"total": [total.ravel()]})

    total = np.zeros((FOURIER_FEATURES + 1) * (FOURIER_FEATURES + 2))
    for row in learned.select("stats", "quality").mapInPandas(equations, "total array<double>").toLocalIterator():
        total += np.array(row["total"])
    total = total.reshape(FOURIER_FEATURES + 1, -1)
    penalty = RIDGE * max(1.0, total[0, 0]) * np.eye(FOURIER_FEATURES + 1)
    penalty[0, 0] = 1e-9
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    model = QualityModel(kernel, weights, np.array([0.0]), np.array([0.5]))

    def scored(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield pd.DataFrame({"raw": model.raw(part["stats"]), "quality": part["quality"].astype(float)})

    points = checked.select("stats", "quality").mapInPandas(scored, "raw double, quality double")
    points = saved(points.groupBy("raw").agg(F.avg("quality").alias("share"), F.count(F.lit(1)).cast("double").alias("weight")))
    if points.isEmpty():
        return model
    curve = IsotonicRegression(featuresCol="raw", labelCol="share", weightCol="weight").fit(points)
    return QualityModel(kernel, weights, curve.boundaries.toArray(), curve.predictions.toArray())


def score_quality(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 if 0.5 or more).

    ``labels(doc_id, quality)`` teaches the scores; only text statistics enter them.
    Held-out rows (fold 1) are scored but never learned from.  Null and empty texts are
    scored as a text of length 0.  If a document has several labels, the lowest counts.
    """
    rows = saved(docs.select("doc_id", statistics(F.coalesce(F.col("text"), F.lit(""))).alias("stats")))
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.min("quality").alias("quality"))
    model = fit_quality(rows.join(known, rows["doc_id"] == known["_labelled"]).select("doc_id", "stats", "quality"), most_labels)

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(stats))

    scored = rows.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be of low quality, with the columns of ``docs``.

    Of several rows with one doc_id, all stay if one is good.  Rows without a doc_id stay.
    """
    scored = score_quality(docs, labels).groupBy(F.col("doc_id").alias("_rejected")).agg(F.max("predicted").alias("_good"))
    rejected = scored.where("_good = 0").hint("shuffle_hash")
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")
