"""Packing and training order: exact round trips of the token ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtside.llm import packing, tokens, training_order
from courtside.llm.tokens import encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


def test_ids_equal_those_of_the_tokenizer_file(ranks):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", " a  b\n c", "it's <|endoftext|> é日本", "x" * 3000, "1 22 333\t\r\n"):
        assert encode(ranks, text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_very_long_runs_of_blanks_have_ids(ranks):
    run, size = " " * 1_200_000, 1_200_000
    one, word = encode(ranks, " ").tolist(), encode(ranks, " a").tolist()
    assert encode(ranks, run).tolist() == encode(ranks, " " * 300_000).tolist() * 4
    assert encode(ranks, f"a{run}a").tolist()[-len(word) :] == word
    assert len(encode(ranks, f"{run}<|endoftext|>")) == len(encode(ranks, run)) + 1 and len(one) == 1


def test_long_runs_are_cut_like_short_ones(ranks, monkeypatch):
    texts = ["a" + " " * 9 + "b", " " * 9, "a\n\n \n\n\n \nb" + "\t" * 8 + "1", " " * 7 + "<|endoftext|>" + " " * 7 + "."]
    expected = [encode(ranks, t).tolist() for t in texts]
    monkeypatch.setattr(tokens, "LONGEST_RUN", 5)
    assert [encode(ranks, t).tolist() for t in texts] == expected


def test_windows_are_near_equal_and_within_capacity():
    sizes = np.random.default_rng(1).integers(1, 513, 500)
    windows = packing.share_out(sizes, 2048)
    loads = np.bincount(windows, sizes)
    assert loads.max() <= 2048 and loads.min() > 1900


def test_pieces_rebuild_every_document(ranks, odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.start, bytes(r.tokens)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, parts in docs.items():
        ids = np.frombuffer(b"".join(t for _, t in sorted(parts)), "<u4")
        assert ids.tolist() == [*encode(ranks, texts[doc_id]), 1]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(odd_docs, ranks).select("doc_id").distinct().count() == 7
    assert packing.pack_documents(no_docs, ranks).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation_that_can_be_undone(size):
    slots = training_order.permuted(np.arange(size), size, key=3)
    assert sorted(slots) == list(range(size))
    assert training_order.permuted(slots, size, key=3, back=True).tolist() == list(range(size))


@pytest.mark.parametrize(("size", "rows"), [(0, 8192), (50_000 * 8192, 8192), (50_000 * 8192 + 1, 16_384), (12_500_000_000, 262_144)])
def test_shards_grow_instead_of_becoming_too_many(size, rows):
    assert training_order.rows_per_shard(size) == rows


def test_training_order_keeps_all_ids_and_can_resume(spark, ranks, odd_docs, no_docs, tmp_folder):
    stored = training_order.token_sequences(odd_docs, ranks, length=64).persist()
    size = training_order.write_training_order(stored, f"{tmp_folder}/order", key=5, rows=100)
    read = training_order.read_training_order(spark, f"{tmp_folder}/order", rows=100).orderBy("slot").collect()
    assert [r.slot for r in read] == list(range(size)) and {r.shard for r in read} == set(range(-(-size // 100)))
    assert sorted(bytes(r.tokens) for r in read) == sorted(bytes(r.tokens) for r in stored.collect())
    total = sum(len(encode(ranks, r.text or "")) + 1 for r in odd_docs.collect())
    assert sum(r.n_tokens for r in read) == total
    later = training_order.read_training_order(spark, f"{tmp_folder}/order", slot=150, rows=100)
    assert later.count() == size - 150
    empty = training_order.token_sequences(no_docs, ranks)
    assert training_order.write_training_order(empty, f"{tmp_folder}/none", key=5) == 0
    assert training_order.read_training_order(spark, f"{tmp_folder}/none").count() == 0
