"""Packing into sequences: every token once, little padding, and ids that decode to the text. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from upliftkit.llm import packing

SCHEMA = "doc_id long, text string, start string, tokens long"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def padding(lengths, size):
    """A sequence is padded to the full size unless its length is a power of two."""
    return sum(size - n for n in lengths if n & (n - 1))


@pytest.mark.parametrize("kind", ["any", "alike", "short", "whole"])
def test_each_token_is_packed_once(kind):
    rng = random.Random(3)
    draw = {"any": lambda: rng.randint(1, 500), "alike": lambda: 55, "short": lambda: rng.randint(1, 5), "whole": lambda: rng.choice([1, 99, 100, 300])}
    for n in (0, 1, 2, 30, 200):
        lengths = [draw[kind]() for _ in range(n)]
        sequences = packing.pack(lengths, 100, 2)
        held = defaultdict(list)
        for pieces in sequences:
            assert 0 < sum(length for *_, length in pieces) <= 100
            for document, start, length in pieces:
                held[document] += range(start, start + length)
        assert [sorted(held[d]) for d in range(n)] == [list(range(length)) for length in lengths]
        assert padding([sum(length for *_, length in pieces) for pieces in sequences], 100) <= 2 * len(sequences)


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(4)
    tree, rooms = packing.OpenSequences(50), []
    for n in range(500):
        if rng.random() < 0.6:
            rooms.append(rng.randint(0, 50))
            tree.add(n, rooms[-1])
        else:
            need = rng.randint(1, 50)
            best = min((r for r in rooms if r >= need), default=None)
            found = tree.take_tightest(need)
            assert (found and found[1]) == best
            if found:
                rooms.remove(best)


def test_pieces_join_to_the_tokenized_texts(spark, tokenizer, monkeypatch):
    rng = random.Random(5)
    texts = ["Ein Satz über Ωmega, 12.5 % & 日本語.\n\n" * rng.randint(1, 90) for _ in range(40)]
    texts += [None, "", " \t ", "x" * 30_000, texts[0], "<|endoftext|> is plain text here", "á \U0001f600\x00"]
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)] + [(None, "without an id", None, None)]
    monkeypatch.setattr(packing, "LOT", 3000)
    out = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer, size=256).collect()
    reader = Tokenizer.from_file(tokenizer)
    reader.encode_special_tokens = True
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.id].append((r.start, r.length, np.frombuffer(r.tokens, "<u4").tolist(), r.doc_tokens))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        want = [*reader.encode(text or "", add_special_tokens=False).ids, 1]
        got = [t for _, length, tokens, total in sorted(pieces[i]) for t in tokens if length == len(tokens) and total == len(want)]
        assert got == want
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_quick_encoding_of_long_runs_and_odd_letters(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        encode = packing.encoder(file.read())
    reader = Tokenizer.from_file(tokenizer)
    rng = random.Random(6)
    texts = ["".join(chr(rng.choice([32, 10, 9, 39, rng.randint(33, 0x2FF), rng.randint(0x300, 0xD7FF)])) for _ in range(50)) for _ in range(300)]
    for text in [*texts, " " * 300_000, "I'll we're  it's"]:
        assert encode(text).tolist() == reader.encode(text, add_special_tokens=False).ids
