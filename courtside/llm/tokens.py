"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# What \s means in the pattern: the characters with the Unicode property White_Space.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# The pattern keeps a step back for each blank of a run, and fails beyond a million of them.
LONGEST_RUN = 500_000


def read_ranks(path: str) -> bytes:
    """A vocabulary file: on each line a token in base 64 and its rank, which is its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encodings_of(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a vocabulary, and one that never splits a text; built once in each worker process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: max(table.values()) + 1}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens=special)
        for name, pattern in (("ranked-bytes", PATTERN), ("unsplit-bytes", "(?s:.+)"))
    )


def _parts(ranks: bytes, text: str) -> Iterator[list[int]]:
    """Ids of consecutive parts of a text. A very long run of blanks is one part, as the pattern has it."""
    encoding, unsplit = encodings_of(ranks)
    at = 0
    for run in BLANKS.finditer(text) if len(text) > LONGEST_RUN else ():
        if run.end() - run.start() > LONGEST_RUN:
            # The last blank before a word belongs to what follows.
            end = run.end() - (run.end() < len(text))
            yield encoding.encode_ordinary(text[at : run.start()])
            yield unsplit.encode_ordinary(text[run.start() : end])
            at = end
    yield encoding.encode_ordinary(text[at:])


def encode_plain(ranks: bytes, text: str) -> np.ndarray:
    """Token ids of a text in which ``<|endoftext|>`` is plain text like any other."""
    return np.array([token for part in _parts(ranks, text) for token in part], np.int64)


def encode(ranks: bytes, text: str) -> np.ndarray:
    """Token ids of a text. The text ``<|endoftext|>`` becomes the one id after the last rank."""
    ids: list[int] = []
    for nth, between in enumerate(text.split(END_OF_TEXT)):
        if nth:
            ids.append(encodings_of(ranks)[0].eot_token)
        for part in _parts(ranks, between):
            ids += part
    return np.array(ids, "<u4")
