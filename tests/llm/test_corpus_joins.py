"""Shingle joins, token alignment and conversation repair against brute-force versions."""

from __future__ import annotations

import hashlib
import heapq
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import alignment, conversation_repair, shingle_join
from courtside.llm.tokens import read_ranks

DOCS = "doc_id long, text string"


def shingles(text: str) -> frozenset:
    words = text.split()
    width = min(5, len(words))
    return frozenset(zip(*(words[i:] for i in range(width)))) if words else frozenset()


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    """The smallest id reachable from each, over all pairs."""
    found = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {i: low if c == high else c for i, c in found.items()}
    return found


@pytest.mark.parametrize("tile_rows", [1000, 7])
def test_similar_texts_equal_all_pairs(spark, tile_rows):
    """A large group of near copies, chains of edits, common passages, repeated and tiny texts."""
    rng = np.random.default_rng(3)
    passage = " ".join(f"p{i}" for i in range(60))
    base = [f"w{i}" for i in rng.integers(0, 400, 80)]
    texts = ["", " \n", "one", "one", "a b c d e", "a b c d", passage, passage + " end"]
    for _ in range(60):
        near = list(base)
        for at in rng.integers(0, 80, rng.integers(0, 4)):
            near[at] = f"x{rng.integers(0, 50)}"
        texts.append(" ".join(near))
    for i in range(30):
        texts.append(passage + " " + " ".join(f"v{i}-{j}" for j in range(rng.integers(1, 40))))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, rows[9]], DOCS).repartition(3)
    got = shingle_join.similar_texts(docs, block_shingles=500, tile_rows=tile_rows, sample_rows=50).collect()
    sets = {i: shingles(t) for i, t in rows}
    expected = components(sets, 80)
    assert len(got) == len(rows) + 1 and len(set(expected.values())) > 20
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id]) for r in got)


def test_similar_texts_of_odd_rows(spark, odd_docs, no_docs):
    assert shingle_join.similar_texts(no_docs).collect() == []
    got = Counter(map(tuple, shingle_join.similar_texts(odd_docs).collect()))
    assert got == Counter({
        (1, 0, 1): 1, (2, 0, 2): 1, (3, 0, 3): 1, (4, 1, 4): 1, (5, 1, 5): 2, (6, 7, 6): 1, (None, 4, None): 1,
    })


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    files = [read_ranks(os.path.join(folder, f)) for f in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    return plain, sentencepiece.SentencePieceProcessor(model_proto=files[1]), files


def linked_groups(vocabularies, text: str) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between the places where both tokenizers cut, walking along the bytes."""
    plain, pieces, files = vocabularies
    known = alignment.token_pairs(*files)
    sides = []
    for ids, table in (
        (plain.encode(" " + text, add_special_tokens=False).ids, known.a_bytes), (pieces.encode(text), known.b_bytes),
    ):
        assert b"".join(table[i] for i in ids) == (" " + text).encode()
        sides.append([(i, sum(len(table[j]) for j in ids[: n + 1])) for n, i in enumerate(ids)])
    groups, before = [], 0
    for cut in sorted({e for _, e in sides[0]} & {e for _, e in sides[1]}):
        groups.append(tuple([i for i, e in side if before < e <= cut] for side in sides))
        before = cut
    return groups


def test_token_links_equal_a_plain_count(spark, vocabularies, monkeypatch):
    texts = ["It's 12:30, é日本 😀!", "the the the  the\n\nthe", "<|endoftext|> </s> plain", "x" * 50, "      a\tb", "naïve ﬁne", "the end"]
    rows = [*enumerate(texts), (20, None), (21, ""), (22, "the end"), (23, "a▁b")]
    docs = spark.createDataFrame(rows, DOCS).repartition(2)
    got = {r.doc_id: r for r in alignment.align_tokens(docs, *vocabularies[2]).collect()}
    groups = {i: linked_groups(vocabularies, t) for i, t in rows if t and "▁" not in t}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    held = Counter(pair for found in links.values() for pair in found)
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    assert set(got) == {i for i, _ in rows}
    for i, r in got.items():
        if i not in groups:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[i])
        assert tuple(r)[1:] == (
            sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]), links[i].total(),
            sum(n for p, n in links[i].items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in links[i].items()),
            hashlib.sha256(text.encode()).hexdigest(),
        )


def test_planes_hold_documents_and_link_counts():
    rng = np.random.default_rng(5)
    pairs, docs, times = rng.integers(0, 9, 3000), rng.integers(0, 70, 3000), rng.integers(1, 40, 3000)
    expected = defaultdict(Counter)
    for p, d, t in zip(pairs.tolist(), docs.tolist(), times.tolist()):
        expected[p][d] += t
    found = alignment.postings(pairs, docs, times)
    for pair, n, links, planes in zip(*(found[c].to_pylist() for c in ("pair", "documents", "links", "planes"))):
        held = Counter()
        for entry in planes:
            plane, place, bits = entry >> 21, entry >> 8 & 8191, entry & 255
            held.update({place * 8 + b: 1 << max(plane - 1, 0) for b in range(8) if bits >> b & 1})
        assert held == expected[pair] and (n, links) == (len(held), held.total())


def test_alignment_of_odd_rows(spark, vocabularies, odd_docs, no_docs):
    assert alignment.align_tokens(no_docs, *vocabularies[2]).collect() == []
    got = alignment.align_tokens(odd_docs, *vocabularies[2], keep=("doc_id", "a.b", "shard"))
    rows = got.collect()
    assert got.columns[:3] == ["doc_id", "a.b", "shard"] and len(rows) == 8 and {r.shard for r in rows} == {9}
    assert {r.n_links > 0 for r in rows if r.doc_id in (None, 3, 4, 5, 6)} == {True}


def cheapest_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, least audit and result, by trying edits in order of cost and audit."""
    seen, faults = set(), []
    for role, text in rows:
        shown = text.strip(conversation_repair.BLANKS)
        faults.append("delete" if not shown or (role, text) in seen else "" if shown[-1] in ".!?" else "cut")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", at, new[0], (*out, new + ":")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] != "delete":
                more = 3 * (faults[at] == "cut")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, new[0], (*out, f"{new}:{text}")))
                if role and last + role[0] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))


def test_repairs_equal_a_full_search(spark):
    # Made-up chat turns, with every fault that a repair has to deal with.
    rng = np.random.default_rng(8)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "Maybe", " ", "Why? ", "So", "Fine.", "Go on."]
    rows = [
        (conv, turn, str(rng.choice(roles, p=[0.1, 0.4, 0.4, 0.05, 0.05])), str(rng.choice(texts)))
        for conv in range(150) for turn in range(rng.integers(1, 14))
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    plans = conversation_repair.plan_repairs(table, batch_rows=100).cache()
    got = {r.conv_id: r for r in conversation_repair.repair_digests(table, plans).collect()}
    messages = defaultdict(list)
    for r in conversation_repair.repaired_messages(table, plans).orderBy("conv_id", "nth").collect():
        messages[r.conv_id].append(f"{r.role}:{r.text}")
    assert len(got) == 150
    for conv, r in got.items():
        cost, audit, repaired = cheapest_repair([(role, text) for c, _, role, text in rows if c == conv])
        assert (r.cost, r.audit, messages[conv]) == (cost, audit, repaired)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_repair_of_odd_conversations(spark):
    # Made-up chat turns: null values, missing turns, a long conversation, and one without any rows.
    rows = [(1, None, None, None), (1, 4, "user", "Hi."), (1, 7, "assistant", "Hello."), (None, 1, "user", "Ok")]
    rows += [(3, i, "ua"[i % 2] + "x", f"{i}.") for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    known = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] for r in conversation_repair.repair_report(table, known).collect()}
    assert got == {
        1: (2, 1, 0, 0, 1, 4, "DKK"), 2: (0, 0, 0, 0, 0, 0, ""), 3: (0, 0, 0, 0, 0, 0, "K" * 3000), None: (0, 0, 0, 1, 0, 4, "D"),
    }
    assert conversation_repair.repair_report(table.where(F.lit(False))).collect() == []
