"""Importance resampling against a plain computation over characters. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from upliftkit.llm import resampling

SCHEMA = "doc_id long, text string, id string, score string"


def plain(rows, target, longest, buckets):
    """``(id, n_features, weight, score, rank)`` of each row, by regular expressions and whole strings."""

    def runs(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        joined = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in joined]

    own, wanted = [runs(t) for _, t, *_ in rows], [b for t in target for b in runs(t)[1]]
    s, t = Counter(b for _, found in own for b in found), Counter(wanted)
    all_s, all_t = sum(s.values()) + buckets, len(wanted) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    out = []
    for (i, *_), (n_words, found) in zip(rows, own):
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([n_words >= 20, i, len(found), weight, weight + noise])
    best = sorted((-x[4], x[1]) for x in out if x[0])
    places = {i: n for n, (_, i) in enumerate(best[: len(best) * 10 // 100], 1)}
    return {(*x[1:], places.get(x[1])) for x in out}


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_match_a_plain_computation(spark, longest):
    rng = random.Random(7)
    say = lambda n, of: " ".join(rng.choice(of) for _ in range(n))
    common, rare = ["The", "über-Maß", "x1", "don't", "日本", "A_b"], ["wanted", "Target", "42"]
    rows = [(i, say(rng.randint(0, 60), common + rare * (i % 3)), "clash", "clash") for i in range(300)]
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "-- \x00 !", None, None), (1003, say(50_000, common), None, None)]
    target = [say(40, rare + common[:1]) for _ in range(5)] + [None, ""]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = resampling.draw_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=500)
    assert set(map(tuple, got.collect())) == plain(rows, target, longest, 500)


def test_drawn_documents_resemble_the_target(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice("abcd" if i % 5 else "wxyz") for _ in range(30))) for i in range(1000)]
    target = spark.createDataFrame([("w x y z " * 30,)], "text string")
    got = resampling.draw_documents(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank IS NOT NULL").collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 101))
    assert sum(r.id % 5 == 0 for r in got) > 80


def test_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    rows = [(1, "word " * 25)] * 20 + [(None, "word " * 25)] * 10
    got = resampling.draw_documents(spark.createDataFrame(rows, "doc_id long, text string"), target).collect()
    assert len(got) == 30 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resampling.draw_documents(spark.createDataFrame([], "doc_id long, text string"), target).count() == 0
