"""Secrets in texts: fixed patterns, and strings that compression finds novel.

Beside the fixed patterns, any long string that stands shortly after a sensitive word is a
candidate. It counts as a secret if it is incompressible where it stands: its marginal size is
what zstandard needs for the text around it with the string, less what it needs without,
given a dictionary of common identifiers. Names and paths are cheap there, random keys are not.
A string may be of any length, have parts joined by dots, and go on over the following lines.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.spans import SPANS, count_of, overlap_test, span, spans_text
from courtside.llm.texts import documents, map_texts, numbered_columns

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")

# Words that announce a credential, each followed by at most REACH other characters. A word may be
# part of a camel-case name, such as secretKey or APIToken.
_EDGE = "(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
CUE = re.compile(
    rf"(?:(?<![A-Za-z])|{_EDGE})"
    "(?i:auth|authorization|bearer|credentials?|private|signature|passphrase|pwd|secret|token|key)"
    rf"(?:(?![A-Za-z])|{_EDGE})"
)
CUE_WORDS = ("auth", "bearer", "credential", "private", "signature", "passphrase", "pwd", "secret", "token", "key")
REACH = 40
# The letter of an escaped line break is not part of the string after it.
START = re.compile(r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nr])|(?<=\\[nr]))[A-Za-z0-9+/_-]{16}")
STRING = re.compile(r"[A-Za-z0-9+/_-]+(?:\.\.?[A-Za-z0-9+/_-]+)*(?:==?(?![A-Za-z0-9+/_=-]))?")
# The end of a line, also one written as an escape or between the quoted parts of a string in code.
BREAK = r"""(?:(?:\\[rn])*["']?[ \t]*[+\\]?[ \t]*\r?\n[ \t]*["']?|(?:\\[rn])+)"""
NEXT_LINE = re.compile(rf"""{BREAK}([A-Za-z0-9+/_-]+={{0,2}})(?=[ \t]*(?:[\r\n"'\\;,)]|\Z))""")
# Words and names, as opposed to a piece of a key.
NAMES = re.compile(r"(?:[-+/_]|(?:[A-Z]?[a-z]{2,}+)+[0-9]*+|[A-Z]++[0-9]*+|[a-z0-9]\b|[0-9]++)+")
# Characters of a string that are judged at once.
PIECE = 200
# What code and configuration usually hold beside credentials.
IDENTIFIERS = " ".join(
    f"{a}{sep}{b}"
    for a in ("get", "set", "user", "access", "client", "server", "private", "public", "config", "default", "request")
    for b in ("name", "value", "key", "token", "secret", "password", "file", "path", "session", "string", "header")
    for sep in ("", "_", "-", "/")
).encode()
_compress = zstandard.ZstdCompressor(
    level=19, dict_data=zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
).compress
_HEX_ONLY = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))


def pattern_spans(text: str) -> list[dict[str, int]]:
    """Matches of the fixed patterns; those too short for their kind are dropped."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"x" * 24 in text.encode("utf-8", "surrogatepass").translate(_HEX_ONLY):
        found += [span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def string_end(text: str, start: int) -> int:
    """Where the string that begins at ``start`` ends, with the lines that continue it.

    A following line belongs to it if it holds nothing else and does not read like names. After
    two lines of equal length, a shorter last one may read like anything.
    """
    end = STRING.match(text, start).end()
    width, wrapped = end - start, False
    while line := NEXT_LINE.match(text, end):
        size = len(line[1])
        if NAMES.fullmatch(line[1]) and not (wrapped and size <= width):
            break
        wrapped, width, end = size == width, size, line.end(1)
    return end


def is_novel(text: str, start: int, end: int, least_share: float, around: int = 200) -> bool:
    """Whether the string adds over ``least_share`` of its length to the compressed text around it.

    Any long string compresses somewhat, so it is judged in equal pieces, and one novel piece is enough.
    """
    if not re.search(r"[^0-9A-Fa-f\s]", text[start:end]):
        least_share *= 4 / 6  # A hexadecimal digit holds 4 bits, another character of a key 6.
    count = -(-(end - start) // PIECE)
    cuts = [start + (end - start) * i // count for i in range(count + 1)]
    rest = (text[end : end + around] + text[max(0, start - around) : start]).encode("utf-8", "surrogatepass")
    alone = len(_compress(rest))
    return any(len(_compress(rest + text[a:b].encode())) - alone > least_share * (b - a) for a, b in zip(cuts, cuts[1:]))


def novel_spans(text: str, known: list[dict[str, int]], least_share: float = 0.7) -> list[dict[str, int]]:
    """Strings near a sensitive word that are novel where they stand (see :func:`is_novel`).

    They must mix digits and letters, and reach beyond each of the ``known`` spans.
    """
    lowered = text.lower()
    found = []
    taken = overlap_test(known)
    judged = 0
    if any(word in lowered for word in CUE_WORDS):
        for cue in CUE.finditer(text):
            at = max(judged, cue.end())
            while m := START.search(text, at, cue.end() + REACH + 16):
                start, at = m.start(), string_end(text, m.start())
                judged = at
                mixed = re.search("[0-9]", text[start:at]) and re.search("[A-Za-z]", text[start:at])
                # The range from the last character to the first overlaps only spans that hold the whole string.
                if mixed and not taken(at - 1, start + 1) and is_novel(text, start, at, least_share):
                    found.append(span(start, 3, at))
    return found


def _both(texts: list[str]) -> dict[str, list]:
    base = [pattern_spans(t) for t in texts]
    return {"base": base, "novel": [novel_spans(t, known) for t, known in zip(texts, base)]}


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, then ``base`` and ``novel``: arrays of spans, empty for a null text, for every row."""
    return map_texts(docs, _both, f"base {SPANS}, novel {SPANS}", keep)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of their spans, and all spans."""
    base, every = F.col("base"), F.concat("base", "novel")
    return find_secrets(documents(spark, tables_dir)).select(
        "doc_id",
        *[count_of(base, i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])],
        F.sha2(spans_text(base, KINDS).cast("binary"), 256).alias("base_sha256"),
        spans_text(every, KINDS).alias("spans"),
    )


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping ones become one mask."""
    base = pattern_spans(text)
    parts, at = [], 0
    for s in sorted(base + novel_spans(text, base), key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], mask]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]]) if at else text


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows, with the secrets in ``text`` masked and ``n_chars`` counted anew; null texts stay."""
    masked = lambda texts: {"masked": list(map(redact, texts))}
    found, names = numbered_columns(docs, masked, "masked string", docs.columns)
    columns = {c: F.col(n) for n, c in names.items()}
    changed = columns["text"].isNotNull() & (F.col("masked") != columns["text"])
    new = {"text": F.col("masked")}
    if "n_chars" in columns:
        new["n_chars"] = F.length("masked").cast(docs.schema["n_chars"].dataType)
    return found.select(*[
        (F.when(changed, new[c]).otherwise(old) if c in new else old).alias(c) for c, old in columns.items()
    ])
