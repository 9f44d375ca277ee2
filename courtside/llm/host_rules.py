"""Quality rules for documents, judged together with the host that they come from.

Each document is measured on its own. The share of failing documents of every host is then
shrunk towards the share usual among hosts, with a beta prior fitted to all hosts, so that a
host with few documents is not condemned by one of them. The verdict on a host holds for
all of its documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import documents, map_texts
from courtside.sources.storage import fresh_folder

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, its words that lie in five-word windows found twice or more in it.

    ``owner`` has the number of each word's text; the words of a text are consecutive.
    """
    if len(words) < WINDOW:
        return np.zeros(texts, np.int64)
    ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    key, distinct = ids, ids.max() + 1
    for step in range(1, WINDOW):
        # Numbering the windows anew at each step keeps the combined numbers exact.
        key = pd.factorize(key[:-1] * distinct + ids[step:])[0].astype(np.int64)
    first, last = owner[: len(key)], owner[WINDOW - 1 :]
    own = first == last
    again = pd.Series(key * texts + first)[own].duplicated(keep=False).to_numpy()
    at = np.flatnonzero(own)[again]
    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=texts)


def measure_texts(texts: list[str]) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of whole texts; words are runs of anything but ASCII white space."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    words = [r.split() for r in raw]
    sizes = np.array([len(w) for w in words], np.int64)
    lines = [[x for x in r.split(b"\n") if x.strip()] for r in raw]
    return {
        "n_words": sizes,
        # Deleted bytes are one-byte characters, so the difference counts characters.
        "word_chars": np.array([len(t) - len(r) + len(r.translate(None, SPACES)) for t, r in zip(texts, raw)]),
        "n_symbols": np.array([len(r) - len(r.translate(None, SYMBOLS)) for r in raw]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": repeated_words(
            [w for own in words for w in own], np.repeat(np.arange(len(texts)), sizes), len(texts)
        ),
    }


def document_rules(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """``keep``, the ``MEASURES``, ``base_failed`` and ``failed`` for every row.

    ``base_failed``: under 10 words, or over 20 % repeated words. ``failed`` adds over one
    symbol for every 10 words and over 30 repeated lines for every 100 words. A null text has no words.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    more = (10 * F.col("n_symbols") > F.col("n_words")) | (100 * F.col("n_dup_lines") > 30 * F.col("n_words"))
    return map_texts(docs, measure_texts, MEASURES, keep).withColumn("base_failed", base).withColumn(
        "failed", base | more
    )


def host_verdicts(rows: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """``host, host_docs, host_rate, host_kept``: one row for each host that is not null.

    ``rows`` has ``failed`` for each document. The prior's mean and weight follow from the mean
    and the variance of the hosts' rates; one host alone, or hosts that all agree, get a prior
    worth ten documents. A host is kept while its shrunk rate is at most ``most_failures``.
    """
    hosts = rows.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("host_docs"), F.count_if("failed").alias("bad")
    )
    # Moments over hosts, each weighted by its documents; one row, whatever the number of hosts.
    rate = F.col("bad") / F.col("host_docs")
    total = F.sum("host_docs")
    mean = F.sum("bad") / total
    spread = F.sum(F.col("host_docs") * rate * rate) / total - mean * mean
    noise = mean * (1 - mean) * F.count("*") / total
    found = hosts.agg(mean.alias("mean"), (spread - noise).alias("between")).first()
    mean = found["mean"] if found["mean"] is not None else 0.0
    between = found["between"] or 0.0
    weight = min(1e6, max(2.0, mean * (1 - mean) / between - 1)) if between > 0 else 10.0
    shrunk = (F.col("bad") + F.lit(mean * weight)) / (F.col("host_docs") + F.lit(weight))
    return hosts.select(host, "host_docs", shrunk.alias("host_rate"), (shrunk <= most_failures).alias("host_kept"))


def apply_host_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, the document measures, ``base_failed``, ``failed`` and ``kept`` for every row.

    ``kept`` is false if ``base_failed``, else the verdict on the host; a document without a host
    is judged by its own ``failed``. The measures are written once to the shared work folder, since the
    hosts and the documents both need them. Only condemned hosts are joined back, from a stored table
    whose size Spark knows, so a host with very many documents need not be shuffled to one task.
    """
    spark = docs.sparkSession
    path, condemned_path = fresh_folder(spark, "rule-measures"), fresh_folder(spark, "condemned-hosts")
    document_rules(docs, ("doc_id", host)).write.parquet(path)
    measured = spark.read.parquet(path)
    host_verdicts(measured, host).where("not host_kept").select(host, "host_kept").write.parquet(condemned_path)
    joined = measured.join(spark.read.parquet(condemned_path), host, "left")
    own = F.when(F.col(host).isNull(), ~F.col("failed")).otherwise(F.coalesce("host_kept", F.lit(True)))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & own).alias("kept"), "failed",
    )


def document_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with ``source`` as its host."""
    return apply_host_rules(documents(spark, tables_dir))
