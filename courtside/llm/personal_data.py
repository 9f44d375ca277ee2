"""Personal data in texts: fixed patterns, and spans that weak labelers agree on.

The fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their
usual form. Looser candidates (grouped numbers, capitalised word pairs, disguised
addresses) are judged without labelled data. Labelers looking at the form, at word lists and at
the context each vote for or against a candidate, or abstain. Expectation-maximisation estimates
how reliable each labeler is from how all candidates of the corpus were voted on, and
a logistic classifier trained on the resulting probabilities decides on each candidate.
Votes and features are a few bits, so the whole corpus reduces to counts of distinct values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.spans import SPANS, count_of, overlap_test, span, spans_text
from courtside.llm.texts import documents, map_texts
from courtside.sources.storage import fresh_folder

KINDS = ("email", "ip", "card", "phone", "number", "name", "address")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

NUMBER = re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9]{3}\)?[ .-][0-9]{2,4}[ .-][0-9]{4}(?![0-9A-Za-z-])")
NAME = re.compile(r"\b[A-Z][a-zà-ÿ]{2,20} [A-Z][a-zà-ÿ]{2,20}\b")
DISGUISED = re.compile(
    r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63}){1,5}"
)

# Frequent given names, and words that make a capitalised pair something else than a person.
GIVEN_NAMES = frozenset(
    "Anna Anne Antonio Carlos Carmen Claire David Elena Emma Hans Jack James Jean John José Juan Julia Karl Klaus "
    "Laura Louis Lucas Manuel Maria Marie Mary Michael Miguel Paul Peter Pierre Robert Sarah Sophie Thomas William".split()
)
NOT_NAMES = frozenset(
    "Apache City Commons Company Creative Foundation General License Licensed New North Public South Street "
    "Terms The This United University Version".split()
)
# Words shortly before a candidate that speak for or against personal data.
FOR = re.compile(r"\b(call|cell|contact|dear|dr|e-?mail|frau|herr|mobile|monsieur|mr|mrs|ms|name|phone|señora?|ssn|tel)\b", re.I)
AGAINST = re.compile(r"\b(build|chapter|figure|isbn|issue|licensed?|page|section|serial|table|version)\b", re.I)
BEHIND = re.compile(r"[, ]{1,2}(born|geboren|lives|né|née|nacid[oa]|aged|or (?:e-?mail|call))\b", re.I)
LABELERS = 4


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long runs cost linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Every four numbers in a row of a dotted chain, if none exceeds 255."""
    for chain in DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            parts = list(DIGITS.finditer(text, *chain.span()))
            for four in zip(*[iter(parts)] * 4):
                if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in four):
                    yield four[0].start(), four[3].end()


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[dict[str, int]]:
    """Matches of the fixed patterns that have valid values."""
    found = [span(a, 0, b) for a, b in _emails(text)]
    if DIGITS.search(text):
        found += [span(a, 1, b) for a, b in _ip_addresses(text)]
        for m in CARD.finditer(text):
            if len(m[0]) >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(span(m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    found.append(span(m.start(), 3, m.end()))
    return found


def votes_on(text: str, kind: int, match: re.Match) -> tuple[list[int], int]:
    """The labelers' votes (1 for, 2 against, 0 none) on a candidate, and its feature bits."""
    value, before = match[0], text[max(0, match.start() - 30) : match.start()]
    behind = BEHIND.match(text, match.end())
    words = set(value.split())
    digits = DIGITS.findall(value)
    form = 0
    if kind == 4:
        form = 2 if len(set("".join(digits))) < 3 or digits[0] == "000" else 1 if len(digits[1]) < 4 else 0
    elif kind == 6:
        form = 1
    listed = 2 if words & NOT_NAMES else 1 if words & GIVEN_NAMES else 0
    context = 2 if AGAINST.search(before) else 1 if FOR.search(before) else 0
    features = (kind - 4, *(v == 1 for v in (form, listed, context)), *(v == 2 for v in (form, listed, context)), bool(behind))
    bits = sum(int(f) << (i + 1 if i else 0) for i, f in enumerate(features))
    return [form, listed, context, 1 if behind else 0], bits


def candidate_spans(text: str, known: list[dict[str, int]]) -> tuple[list[dict[str, int]], list[int]]:
    """Candidates free of the ``known`` spans, with votes and features packed into one number each."""
    spans, keys, taken = [], [], overlap_test(known)
    patterns = [(4, NUMBER), (5, NAME)] + ([(6, DISGUISED)] if "(at)" in text or "[at]" in text else [])
    for kind, pattern in patterns:
        for m in pattern.finditer(text):
            if not taken(*m.span()):
                votes, bits = votes_on(text, kind, m)
                spans.append(span(m.start(), kind, m.end()))
                keys.append(bits << 8 | sum(v << 2 * i for i, v in enumerate(votes)))
    return spans, keys


def _all_spans(texts: list[str]) -> dict[str, list]:
    base = [pattern_spans(t) for t in texts]
    more = [candidate_spans(t, known) for t, known in zip(texts, base)]
    return {"base": base, "candidates": [m[0] for m in more], "keys": [m[1] for m in more]}


def labeler_agreement(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that the candidates behind each row of ``votes`` are personal data.

    Expectation-maximisation over one hidden truth per candidate. Each labeler has a chance of
    each vote, given the truth; ten made-up votes that are right four times in five anchor it.
    """
    is_vote = np.stack([votes == v for v in (0, 1, 2)], axis=2)
    prior, usual = 0.1, np.array([[0.6, 0.08, 0.32], [0.6, 0.32, 0.08]])
    chance = np.repeat(usual[:, None, :], votes.shape[1], axis=1)
    for _ in range(rounds):
        like = np.stack([np.where(is_vote, np.log(chance[t]), 0).sum(axis=(1, 2)) for t in (0, 1)])
        odds = np.clip(like[1] - like[0] + np.log(prior / (1 - prior)), -30, 30)
        true = 1 / (1 + np.exp(-odds))
        for t, share in enumerate((1 - true, true)):
            seen = np.einsum("n,nlv->lv", counts * share, is_vote) + 10 * usual[t]
            chance[t] = seen / seen.sum(axis=1, keepdims=True)
        prior = (counts @ true + 1) / (counts.sum() + 10)
    return true


def accepted_keys(keys: np.ndarray, counts: np.ndarray, least: float = 0.8) -> list[int]:
    """The keys whose candidates the final classifier takes for personal data."""
    if not len(keys):
        return []
    votes = np.stack([keys >> 2 * i & 3 for i in range(LABELERS)], axis=1)
    truth = labeler_agreement(votes, counts)
    kind = keys >> 8 & 3
    x = np.stack([*(kind == k for k in range(3)), *(keys >> 8 + 2 + i & 1 for i in range(7))], axis=1).astype(float)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta += np.clip(np.linalg.solve(curve, x.T @ (counts * (truth - p)) - 0.1 * beta), -2, 2)
    chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
    # More labelers must speak for a candidate than against it, whatever the corpus is like.
    return [int(k) for k in keys[(chance >= least) & ((votes == 1).sum(axis=1) > (votes == 2).sum(axis=1))]]


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, then ``base`` and ``judged``: arrays of spans, empty for a null text, for every row.

    The candidates are written once to the shared work folder; only the number of candidates for each
    distinct set of votes and features (65,536 at most) reaches the driver.
    """
    path = fresh_folder(docs.sparkSession, "personal-data")
    schema = f"base {SPANS}, candidates {SPANS}, keys array<int>"
    map_texts(docs, _all_spans, schema, keep).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    tally = found.select(F.explode("keys").alias("key")).groupBy("key").count().orderBy("key").toPandas()
    accepted = accepted_keys(tally["key"].to_numpy(np.int64), tally["count"].to_numpy(float))
    if not accepted:
        return found.select(*keep, "base", F.array().cast(SPANS).alias("judged"))
    good = F.array(*map(F.lit, accepted))
    judged = F.filter("candidates", lambda _, i: F.array_contains(good, F.col("keys")[i]))
    return found.select(*keep, "base", judged.alias("judged"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of their spans, and all spans."""
    base, every = F.col("base"), F.concat("base", "judged")
    return find_personal_data(documents(spark, tables_dir)).select(
        "doc_id",
        *[count_of(base, i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
        F.sha2(spans_text(base, KINDS).cast("binary"), 256).alias("base_sha256"),
        spans_text(every, KINDS).alias("spans"),
    )
