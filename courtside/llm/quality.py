"""Text quality by ordinal regression: one score per text, cut by ordered thresholds.

Ratings are grades from 0 up. Every text gets one score from weights on its hashed features, and
the chance of a grade above k is the logistic function of the score less the k-th threshold.
The grades share the weights, so each rating teaches something about all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import chunks, documents, fold_of, map_texts, training_sample
from courtside.sources.tables import read_table

BITS = 11
LEVELS = 10


def text_features(texts: list[str]) -> np.ndarray:
    """A row for each text: roots of the shares of hashed character n-grams, and repetition levels.

    Case and symbols count, as shouting and markup tell about quality. The levels are the share of
    repeated words and of repeated lines in tenths, one column each.
    """
    buckets = 1 << BITS
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)) * buckets, sizes)
    counts, hashed = np.zeros(len(texts) * buckets), codes.astype(np.uint64)
    for size in range(1, 4):
        if size > 1:
            hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
        mixed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * size)
        at = owner[: len(mixed)] + (mixed >> np.uint64(64 - BITS)).astype(np.int64)
        counts += np.bincount(at, minlength=len(counts))
    grams = np.sqrt(counts.reshape(len(texts), buckets) / (3 * sizes[:, None]))
    repeated = np.zeros((len(texts), 2 * LEVELS))
    for i, text in enumerate(texts):
        for k, parts in enumerate((text.split(), text.split("\n"))):
            share = 1 - len(set(parts)) / max(1, len(parts))
            repeated[i, k * LEVELS + min(LEVELS - 1, int(share * LEVELS))] = 1
    return np.hstack([grams, repeated]).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, by text."""
        margin = (features @ self.weights)[:, None] - self.thresholds
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def predict(self, texts: list[str]) -> dict[str, object]:
        above = self.above(text_features(texts))
        return {"expected_grade": above.sum(axis=1), "chances": list(above)}


def train_quality_model(texts: list[str], grades: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> QualityModel:
    """Fit by gradient ascent with per-weight step sizes. With a single grade, all texts get it."""
    top = int(grades.max()) if len(grades) else 0
    width = (1 << BITS) + 2 * LEVELS
    if top == 0 or len(np.unique(grades)) < 2:
        return QualityModel(np.zeros(width, np.float32), np.full(max(1, top), 30.0 if top == 0 else -30.0))
    x = np.vstack([text_features(texts[a:b]) for a, b in chunks(texts)])
    reached = grades[:, None] > np.arange(top)
    share = np.clip(reached.mean(axis=0), 0.01, 0.99)
    # The first threshold is free and each gap to the next is an exponential, so they stay in order.
    start = -np.log(share / (1 - share))
    free = np.r_[start[0], np.log(np.maximum(np.diff(start), 0.05))]
    weights, seen_w, seen_f = np.zeros(width), np.full(width, 1e-8), np.full(top, 1e-8)
    for _ in range(steps):
        steps_up = np.r_[free[0], np.exp(free[1:])]
        model = QualityModel(weights.astype(np.float32), np.cumsum(steps_up))
        above = model.above(x)
        # Chances of the bounds around each text's own grade give the ordinal likelihood's slope.
        ends = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        rows = np.arange(len(x))
        upper, lower = ends[rows, grades], ends[rows, grades + 1]
        mass = np.maximum(upper - lower, 1e-9)
        by_upper, by_lower = upper * (1 - upper) / mass, lower * (1 - lower) / mass
        slope_w = x.T @ (by_upper - by_lower).astype(np.float32) / len(x) - penalty * weights
        slope_t = np.bincount(grades, by_lower, top + 1)[:top] - np.bincount(grades, by_upper, top + 1)[1:]
        slope_f = np.cumsum(slope_t[::-1])[::-1] / len(x) * np.r_[1.0, steps_up[1:]]
        seen_w += slope_w**2
        seen_f += slope_f**2
        weights += 0.5 * slope_w / np.sqrt(seen_w)
        free += 0.1 * slope_f / np.sqrt(seen_f)
    return QualityModel(weights.astype(np.float32), np.cumsum(np.r_[free[0], np.exp(free[1:])]))


def fit_quality_model(rated: DataFrame, sample_rows: int = 6_000, text_bytes: int = 20_000) -> QualityModel:
    """Fit on at most ``sample_rows`` rows of (doc_id, text, grade) with a grade and a text of at most ``text_bytes``."""
    rows = training_sample(rated.where("text is not null and grade >= 0"), sample_rows, text_bytes)
    frame = rows.select("text", F.col("grade").cast("int").alias("grade")).toPandas()
    return train_quality_model(list(frame["text"]), frame["grade"].to_numpy(np.int64))


def grade_texts(
    docs: DataFrame, model: QualityModel, least_grade: int = 1, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``keep``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row's whole text.

    ``tail_probability`` is the chance of ``least_grade`` or better; from one half on, a text is kept.
    A null text is graded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "expected_grade double, chances array<double>"
    graded = map_texts(docs, lambda texts: shared.value.predict(texts), schema, keep)
    tail = F.coalesce(F.get("chances", F.lit(least_grade - 1)), F.lit(0.0))
    return graded.select(*keep, "expected_grade", tail.alias("tail_probability"), (tail >= 0.5).alias("kept"))


def grade_of(quality: Column, toxic: Column) -> Column:
    """0: poor text, 1: good but toxic, 2: good; null without a quality label."""
    return F.when(quality == 0, 0).when(quality == 1, F.when(toxic == 1, 1).otherwise(2))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document; a third of the ratings is held out of the training."""
    docs = documents(spark, tables_dir)
    held_out = fold_of("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    rated = labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    model = fit_quality_model(docs.select("doc_id", "text").join(rated, "doc_id"))
    return grade_texts(docs, model).withColumn("held_out", held_out)
