"""Language identification with averaged subword embeddings and calibrated rejection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtside.llm.subwords import Bags, Stream, bags_of, fit_bag_softmax, gram_buckets, softmax, stream_of
from courtside.llm.texts import chunks, documents, filter_texts, fold_of, map_texts, training_sample

PREDICTION = "lang_pred string, score double, rejected boolean"
SIZES = range(2, 5)
BITS = 17
# Code points of each training excerpt; short, so that short texts are learned too.
EXCERPT = 240
# The highest bar for the best language's probability, below which a text is rejected.
MOST_ACCEPT = 0.35
# So many known n-grams are added to each text, so that one new word does not condemn a short text.
BENEFIT = 50
# A language with fewer held-back texts gets no bar for its share of known n-grams.
LEAST_HELD = 10


def _known_share(known: np.ndarray, stream: Stream, grams: list[np.ndarray]) -> np.ndarray:
    """Share of each text's n-grams that are ``known``, by bucket."""
    hits = sum(np.add.reduceat(known[b] & (b < 1 << BITS), stream.starts, dtype=np.int64) for b in grams)
    count = sum(np.add.reduceat(b < 1 << BITS, stream.starts, dtype=np.int64) for b in grams)
    return (hits + BENEFIT) / (count + BENEFIT)


@dataclass
class LanguageModel:
    """``scores``: by bucket and language. ``scale``: sharpness of the probabilities.

    A text is rejected when the probability of its best language is below ``accept``, or when the
    share of its n-grams that are ``known`` from any language is below that language's ``least_known``.
    The probabilities only weigh the known languages against each other; the share tells a text in
    none of them from one in two of them.
    """

    languages: list[str]
    scores: np.ndarray
    scale: float = 1.0
    accept: float = 0.0
    known: np.ndarray | None = None
    least_known: np.ndarray | None = None

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean score by text and language, how many n-grams each text has, and the known share of them."""
        stream = stream_of(texts)
        grams = gram_buckets(stream, SIZES, BITS)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts), np.int64)
        for buckets in grams:
            total += np.add.reduceat(self.scores[buckets], stream.starts, axis=0)
            count += np.add.reduceat(buckets < 1 << BITS, stream.starts, dtype=np.int64)
        share = np.ones(len(texts)) if self.known is None else _known_share(self.known, stream, grams)
        return total / np.maximum(count, 1)[:, None], count, share

    def predict(self, texts: list[str]) -> dict[str, np.ndarray]:
        logits, count, share = self.logits(texts)
        chance = softmax(self.scale * logits)
        best = chance.argmax(axis=1)
        known = count > 0
        score = np.where(known, chance.max(axis=1), 0.0)
        foreign = False if self.least_known is None else share < self.least_known[best]
        names = np.array([*self.languages, "und"], dtype=object)
        return {
            "lang_pred": names[np.where(known, best, len(self.languages))],
            "score": score,
            "rejected": ~known | (score < self.accept) | foreign,
        }


def _set_known(model: LanguageModel, fit: list[tuple[str, str]], held: list[tuple[str, str]], wrong_rejects: float) -> None:
    """Learn the known n-grams, and for each language the least share of them.

    An n-gram is known if two texts have it, so a single text with a wrong label adds none. Each
    language is also left out in turn: its held-back texts then show how much of a foreign language
    looks known. The bar stands between these and the language's own texts, nearer to its own, and no higher than
    ``wrong_rejects`` allows.
    """
    languages = model.languages
    texts_with = np.zeros((len(languages), (1 << BITS) + 1), np.int32)
    for text, lang in fit:
        texts_with[languages.index(lang), np.unique(np.stack(gram_buckets(stream_of([text]), SIZES, BITS)))] += 1
    every = texts_with.sum(axis=0)
    model.known = every >= 2
    own, foreign = [], [np.zeros(0)]
    for i, lang in enumerate(languages):
        texts = [t for t, x in held if x == lang]
        others = every - texts_with[i] >= 2
        shares = [np.zeros((2, 0))]
        for start, end in chunks(texts):
            stream = stream_of(texts[start:end])
            grams = gram_buckets(stream, SIZES, BITS)
            shares.append(np.stack([_known_share(known, stream, grams) for known in (model.known, others)]))
        inside, outside = np.concatenate(shares, axis=1)
        own.append(np.quantile(inside, wrong_rejects) if len(texts) >= LEAST_HELD else 0.0)
        foreign += [outside] if len(languages) > 1 else []
    lowest, outside = np.array(own), np.concatenate(foreign)
    model.least_known = np.minimum(lowest, (3 * lowest + np.quantile(outside, 0.95)) / 4) if len(outside) else lowest
    model.least_known[lowest == 0] = 0


def train_language_model(
    texts: list[str], languages: list[str], wrong_rejects: float = 0.0005, seed: int = 7
) -> LanguageModel:
    """Fit on labelled texts; every fifth is held back to set sharpness and rejection.

    ``wrong_rejects`` is the share of known-language texts the rejection may cost at most.
    With under 50 texts none is held back, and only the probability rejects.
    Without any text with a letter, the model knows no language and rejects everything.
    """
    rng = np.random.default_rng(seed)
    rows = [(t, lang) for t, lang in zip(texts, languages) if any(map(str.isalpha, t))]
    if not rows:
        return LanguageModel(["und"], np.zeros(((1 << BITS) + 1, 1), np.float32), 1.0, 2.0)
    names = sorted({lang for _, lang in rows})
    held, fit = (rows[::5], [r for i, r in enumerate(rows) if i % 5]) if len(rows) >= 50 else (rows, rows)
    excerpts, labels = [], []
    for text, lang in fit:
        for at in {0, int(rng.integers(0, max(1, len(text) - EXCERPT)))}:
            if any(map(str.isalpha, text[at : at + EXCERPT])):
                excerpts.append(text[at : at + EXCERPT])
                labels.append(names.index(lang))
    if not excerpts:
        excerpts, labels = [t for t, _ in fit], [names.index(lang) for _, lang in fit]
    stream = stream_of(excerpts)
    bags: Bags = bags_of(gram_buckets(stream, SIZES, BITS), stream.starts, BITS)
    model = LanguageModel(names, fit_bag_softmax(bags, np.array(labels), len(names), BITS, batch=128))
    logits, *_ = model.logits([t for t, _ in held])
    truth = np.array([names.index(lang) if lang in names else 0 for _, lang in held])

    def loss(scale: float) -> float:
        return -np.log(softmax(scale * logits)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.scale = min((0.25, 0.5, 1.0, 2.0), key=loss)
    # A text in two known languages gives each about one half, so the bar stays well below that.
    lowest = np.quantile(softmax(model.scale * logits).max(axis=1), wrong_rejects)
    model.accept = float(min(lowest, MOST_ACCEPT))
    if held is not rows:
        _set_known(model, fit, held, wrong_rejects)
    return model


def fit_language_model(labelled: DataFrame, sample_rows: int = 4_000, text_bytes: int = 20_000) -> LanguageModel:
    """Fit on at most ``sample_rows`` rows of (doc_id, text, lang) with a language and a text of at most ``text_bytes``."""
    rows = training_sample(labelled.where("text is not null and lang is not null"), sample_rows, text_bytes)
    frame = rows.select("text", "lang").toPandas()
    return train_language_model(list(frame["text"]), list(frame["lang"]))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, then ``lang_pred, score, rejected`` for every row's whole text.

    ``lang_pred`` is ``und``, with score 0, for a null text or one without a letter; such
    rows are rejected too. Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: shared.value.predict(texts), PREDICTION, keep)


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the labels is held out of the training."""
    docs = documents(spark, tables_dir)
    held_out = fold_of("doc_id", 5) == 0
    model = fit_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows whose text is in one of the languages that ``lang`` names, unchanged."""
    shared = spark.sparkContext.broadcast(fit_language_model(docs.select("doc_id", "text", "lang")))
    return filter_texts(docs, lambda texts: shared.value.predict(texts), PREDICTION, "not rejected")
