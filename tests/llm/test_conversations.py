"""Conversation repair against a search of all edits. The turns are made up for the tests, faults included."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import pytest

from upliftkit.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, key long"


def one_sided(rows):
    """The least ``(cost, edits)`` by trying whole strings of edits in order of cost; no lattice, no merging of ways."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            # Edits of equal cost come out in order of the alphabet, but zero-cost ones may still be on their way.
            rest = [w for w in heap if w[0] == cost]
            while rest:
                c, e, i, l = rest.pop()
                if i == len(rows) and l in ("", "a"):
                    edits = min(edits, e)
                elif i < len(rows) and rows[i] in follow[l]:
                    rest.append((c, e + "K", i + 1, rows[i]))
            return cost, edits
        for role in "ua":
            if role in follow[last]:
                heapq.heappush(heap, (cost + 5, edits + "I", at, role))
        if at < len(rows):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            role, more = rows[at].lower(), 5 * rows[at].isupper()
            if role in follow[last]:
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, role))
            for new in "ua":
                if role != "-" and new != role and new in follow[last]:
                    heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, new))


def test_cheapest_way_matches_trying_all_edits():
    rng = random.Random(1)
    for _ in range(1500):
        rows = "".join(rng.choice("suaxSUAX--uaua") for _ in range(rng.randint(0, 5)))
        cost, edits, roles = conversations.cheapest_way(rows)
        assert (cost, edits) == one_sided(rows), rows
        assert re.fullmatch("(s?(ua)+)?", roles.replace("-", ""))


def test_blocks_join_to_the_same_way():
    rng = random.Random(2)
    for _ in range(300):
        rows = "".join(rng.choice("suaxUA-uaua") for _ in range(rng.randint(1, 14)))
        cuts = sorted({0, len(rows), *(rng.randrange(1, len(rows)) for _ in range(3) if len(rows) > 1)})
        parts = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
        ways = [conversations.block_ways(p, k == 0, k == len(parts) - 1) for k, p in enumerate(parts)]
        chosen = conversations.join_ways(ways)
        whole = conversations.cheapest_way(rows)
        assert (sum(w["cost"] for w in chosen), "".join(w["edits"] for w in chosen), "".join(w["roles"] for w in chosen)) == whole


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    rows = []
    for c in range(60):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"][:: 1 if turn % 2 else -1] + ["system", None, "tool"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            text = rng.choice(["One. ", "Two!\n", "Three", None, "", "\u000b ", f"Question {turn}?", f"Answer {turn}."])
            rows.append((c, None if rng.random() < 0.03 else turn + turn // 5, role, text, "clash", 1))
    rows += [(100, i, ["user", "assistant"][i % 2], f"Turn {i}.", None, None) for i in range(3000)]
    return rows + [rows[0], (None, 1, "user", "No number.", None, None)]


def test_faults_and_repairs_of_whole_tables(spark, turns, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 7)
    report, repaired = conversations.repair_conversations(spark.createDataFrame(turns, SCHEMA).repartition(4))
    said = defaultdict(list)
    for r in repaired.orderBy("position").collect():
        said[r.conversation].append(r)
    found = {r.conversation: r for r in report.collect()}
    assert set(found) == {c for c, *_ in turns}
    for c, r in found.items():
        rows = [(t, role or "", text or "") for x, t, role, text, *_ in turns if x == c]
        numbers = {t for t, *_ in rows if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.blank == sum(not text.strip() for *_, text in rows)
        assert r.duplicate == len(rows) - r.blank - len({x[1:] for x in rows if x[2].strip()})
        assert r.blank + r.duplicate + r.truncated <= len(rows) == len(r.audit.replace("I", ""))
        kept = said[c]
        assert "".join(k.edit for k in kept) == r.audit.replace("D", "")
        assert [k.position for k in kept] == list(range(1, len(kept) + 1))
        assert re.fullmatch("(s?(ua)+)?", "".join(k.role[0] for k in kept))
        assert all((k.text == "") == (k.edit == "I") for k in kept)
    assert found[100].audit == "K" * 3000 and [k.text for k in said[100]] == [f"Turn {i}." for i in range(3000)]


def test_no_turns(spark):
    report, repaired = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
