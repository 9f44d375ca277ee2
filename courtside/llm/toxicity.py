"""Toxicity scores from subword bags of words, learned from document labels.

A few hostile words make a long document toxic, and an average over the whole text would
drown them. So the averaged subword embeddings and the linear softmax read one word at a time,
and a document is as toxic as its most toxic word. Labels are given for documents only; training
therefore alternates: the model picks the words that explain each toxic document, then learns
from these and from the words of clean documents. A misspelt word shares most of its n-grams
with the known one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.subwords import BOUNDARY, Bags, Stream, bags_of, fit_bag_softmax, gram_buckets, stream_of
from courtside.llm.texts import chunks, documents, fold_of, map_texts, training_sample
from courtside.sources.tables import read_table

SIZES = range(3, 7)
BITS = 19


def _word_starts(stream: Stream) -> np.ndarray:
    """The boundary before every word."""
    return np.flatnonzero(~stream.inside[:-1] & stream.inside[1:])


@dataclass
class ToxicityModel:
    """``margins``: score of "toxic" over "clean" by bucket; ``scale``, ``shift``: to a probability."""

    margins: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def highest_margins(self, texts: list[str]) -> np.ndarray:
        """Margin of each text's most toxic word; minus infinity without words."""
        stream = stream_of(texts, digits=True)
        words = _word_starts(stream)
        out = np.full(len(texts), -np.inf)
        if len(words):
            total, count = np.zeros(len(words)), np.zeros(len(words), np.int64)
            for buckets in gram_buckets(stream, SIZES, BITS):
                total += np.add.reduceat(self.margins[buckets], words)
                count += np.add.reduceat(buckets < 1 << BITS, words, dtype=np.int64)
            np.maximum.at(out, np.searchsorted(stream.starts, words, "right") - 1, total / count)
        return out

    def predict(self, texts: list[str]) -> dict[str, np.ndarray]:
        margin = self.scale * self.highest_margins(texts) + self.shift
        return {"score": np.where(np.isfinite(margin), 1 / (1 + np.exp(-np.clip(margin, -30, 30))), 0.0)}


def _vocabulary(texts: list[str], toxic: np.ndarray) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Distinct words, how many toxic and clean texts hold each, and each toxic text's words."""
    number: dict[str, int] = {}
    counts = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
    per_text = [np.zeros(0, np.int64)] * len(texts)
    for start, end in chunks(texts):
        stream = stream_of(texts[start:end], digits=True)
        joined = np.where(stream.inside, stream.codes, BOUNDARY).astype(np.uint32).tobytes().decode("utf-32-le")
        for i, at in enumerate(stream.starts):
            stop = stream.starts[i + 1] if i + 1 < len(stream.starts) else len(joined)
            words = {number.setdefault(w, len(number)) for w in joined[at:stop].split()}
            per_text[start + i] = np.fromiter(words, np.int64, len(words))
    for label in (0, 1):
        rows = [per_text[i] for i in np.flatnonzero(toxic == label)]
        counts[label] = np.bincount(np.concatenate([*rows, np.zeros(0, np.int64)]), minlength=len(number))
    held = [per_text[i] for i in np.flatnonzero(toxic == 1)]
    return list(number), np.stack(counts, axis=1), held


def _word_bags(words: list[str]) -> Bags:
    """The n-grams of each word, built from a part of the words at a time."""
    parts = []
    for start in range(0, len(words), 20_000):
        stream = stream_of([" ".join(words[start : start + 20_000])], digits=True)
        parts.append(bags_of(gram_buckets(stream, SIZES, BITS), _word_starts(stream), BITS))
    offsets = np.cumsum([0, *(len(p.buckets) for p in parts)])
    return Bags(
        np.concatenate([p.buckets for p in parts]), np.concatenate([p.starts + o for p, o in zip(parts, offsets)])
    )


def train_toxicity_model(
    texts: list[str], toxic: np.ndarray, passes: int = 2, clean_words: int = 50_000, seed: int = 7
) -> ToxicityModel:
    """Fit on texts labelled 1 (toxic) or 0; with one label only, every score is 0.

    Each pass trains on the words that best explain the toxic texts, and on ``clean_words`` words
    of clean texts at most: the highest-scoring half and a random half. A few clean texts with a
    toxic word, such as quotes or wrong labels, do not make the word clean.
    """
    none = np.zeros((1 << BITS) + 1, np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(none, 1.0, -30.0)
    rng = np.random.default_rng(seed)
    words, counts, held = _vocabulary(texts, toxic)
    bags = _word_bags(words)
    in_clean, in_toxic = counts[:, 0], counts[:, 1]
    # To begin with, a word is as suspect as the smoothed ratio of its toxic to its clean texts.
    share = toxic.mean()
    suspicion = np.log((in_toxic + share) / (in_clean + 1 - share) * (1 - share) / share)
    # A word may be toxic if its ratio is no less than that of a word in one toxic text and no clean one.
    suspect = (in_toxic + share) / (in_clean + 1 - share) >= (1 + share) / (1 - share)
    sizes = np.diff(np.append(bags.starts, len(bags.buckets)))
    evidence = [np.bincount(bags.buckets, np.repeat(c, sizes), 1 << BITS) for c in (in_clean, in_toxic)]
    by_gram = np.log((evidence[1] + share) / (evidence[0] + 1 - share) * (1 - share) / share)
    margin = np.add.reduceat(by_gram[bags.buckets], bags.starts) / sizes + suspicion
    table = none
    for _ in range(passes):
        # Each toxic text names its top word, and others that stand close to it. If no text names a
        # suspect word, each names the top one of its suspect words.
        for pool in (held, [w[suspect[w]] for w in held]):
            named = [w[margin[w] >= margin[w].max() - 0.15 * abs(margin[w].max())] for w in pool if len(w)]
            picked, votes = np.unique(np.concatenate([*named, np.zeros(0, np.int64)]), return_counts=True)
            picked, votes = picked[suspect[picked]], votes[suspect[picked]]
            if len(picked):
                break
        clean = np.flatnonzero((in_clean > 0) & ~suspect)
        if len(clean) > clean_words:
            hard = clean[np.argsort(-margin[clean], kind="stable")[: clean_words // 2]]
            clean = np.union1d(hard, rng.choice(clean, clean_words // 2, replace=False))
        if not len(picked):
            return ToxicityModel(none, 1.0, -30.0)
        rows = np.concatenate([picked, clean])
        weights = np.concatenate([votes / votes.mean(), np.ones(len(clean))])
        weights[: len(picked)] *= max(1.0, 0.3 * len(clean) / len(picked))
        labels = np.r_[np.ones(len(picked), np.int64), np.zeros(len(clean), np.int64)]
        scores = fit_bag_softmax(bags.take(rows), labels, 2, BITS, np.sqrt(weights), epochs=4, seed=seed)
        table = scores[:, 1] - scores[:, 0]
        margin = np.add.reduceat(table[bags.buckets], bags.starts) / sizes
    model = ToxicityModel(table)
    top = np.concatenate([model.highest_margins(texts[a:b]) for a, b in chunks(texts)])
    return _calibrated(model, top, toxic)


def _calibrated(model: ToxicityModel, top: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Logistic scale and shift of the texts' margins, by Newton's method with a small penalty."""
    use = np.isfinite(top)
    x = np.stack([top[use], np.ones(use.sum())], axis=1)
    beta = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic[use] - p) - 0.01 * beta
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope).clip(-2, 2)
    model.scale, model.shift = map(float, beta)
    return model


def fit_toxicity_model(labelled: DataFrame, sample_rows: int = 6_000, text_bytes: int = 20_000) -> ToxicityModel:
    """Fit on at most ``sample_rows`` rows of (doc_id, text, toxic) with a 0 or 1 label and a text of at most ``text_bytes``."""
    rows = training_sample(labelled.where("text is not null and toxic in (0, 1)"), sample_rows, text_bytes)
    frame = rows.select("text", "toxic").toPandas()
    return train_toxicity_model(list(frame["text"]), frame["toxic"].to_numpy(np.int64))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",), threshold: float = 0.7
) -> DataFrame:
    """``keep``, then ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for whole texts.

    A null text, or one without words, scores 0. Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(docs, lambda texts: shared.value.predict(texts), "score double", keep)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of the training."""
    docs = documents(spark, tables_dir)
    held_out = fold_of("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
