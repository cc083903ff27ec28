"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or it has user and assistant turns in
alternation, from a user to an assistant turn, perhaps after one system turn.
Rows can be kept, given the other role, deleted, or preceded by an inserted
empty turn. Blank and repeated rows must go, and a truncated one is dear to keep.

The possible edits form a lattice: its nodes are a place between two rows and
the role of the last turn so far. Dijkstra's algorithm runs from both ends at
once until no cheaper or equally cheap way is left where the two searches meet.
Of the cheapest ways, the one whose edits come first in the alphabet counts.

Rows are ordered in range partitions and cut into blocks, so a conversation of
any length is searched in parallel: a block gets its cheapest ways between all
roles at its ends, and a conversation joins those of its blocks. Texts take no
part in that. They are joined to the turns that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root
from upliftkit.functions.sql import run
from upliftkit.operators.ordering import order_rows

#: Costs of an edit; keeping a row costs nothing.
REROLE, DELETE, INSERT = 1, 2, 5

#: Cost of a truncated row that is not deleted.
TRUNCATED = 5

#: Rows of a conversation that are searched at once.
BLOCK = 1000

#: The role that may follow each; "" stands for the start, where a system turn may come first.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}

#: Where a block's way ends when it is the last one.
END = "end"

WAYS = "array<struct<entry: string, exit: string, cost: long, edits: string, roles: string>>"
CHOSEN = "array<struct<before: long, cost: long, edits: string, roles: string>>"


def _edits(rows: str, at: int, last: str, ending: bool) -> Iterator[tuple[int, str, str, int, str]]:
    """Edits from a node, as ``(cost, edit, role of the turn or "-", next place, next last role)``."""
    following = NEXT[last]
    if at < len(rows) or ending:
        yield INSERT, "I", following, at, following
    if at == len(rows):
        return
    yield DELETE, "D", "-", at + 1, last
    role, more = rows[at].lower(), TRUNCATED * rows[at].isupper()
    if role == "-":
        return
    if role == following or role == "s" and not last:
        yield more, "K", role, at + 1, role
    if role != following:
        yield more + REROLE, "R", following, at + 1, following


@lru_cache(maxsize=100_000)
def cheapest_way(rows: str, entry: str = "", exits: tuple[str, ...] = ("", "a"), ending: bool = True) -> tuple[int, str, str] | None:
    """Cost, edits and resulting roles of the cheapest way through ``rows`` after a turn of role ``entry``.

    A row is the initial of its role (``x`` for any but system, user and
    assistant), a capital if it is truncated, or ``-`` if it must go. Turns
    are inserted behind the last row only if ``ending``.
    """
    # Ways in order of cost, then of rows behind them: edits without cost always pass a row.
    heaps = [(0, 0, "", "", entry)], [(0, 0, "", "", role) for role in exits]
    done: tuple[dict, dict] = {}, {}
    best = None

    def settle(side: int) -> None:
        nonlocal best
        cost, passed, edits, roles, last = heappop(heaps[side])
        at = len(rows) - passed if side else passed
        if (at, last) in done[side]:
            return
        done[side][at, last] = cost, edits, roles
        if side:
            before = ((p, r) for p in (at - 1, at) if p >= 0 for r in NEXT)
            steps = [(c, e, t, p, r) for p, r in before for c, e, t, *to in _edits(rows, p, r, ending) if to == [at, last]]
        else:
            steps = list(_edits(rows, at, last, ending))
        for more, edit, role, to, then in [(0, "", "", at, last), *steps]:
            way = (edit + edits, role + roles) if side else (edits + edit, roles + role)
            if met := done[1 - side].get((to, then)):
                ahead, behind = (met[1:], way) if side else (way, met[1:])
                whole = cost + more + met[0], ahead[0] + behind[0], ahead[1] + behind[1]
                best = whole if best is None else min(best, whole)
            if edit and (to, then) not in done[side]:
                heappush(heaps[side], (cost + more, len(rows) - to if side else to, *way, then))

    for _ in exits:
        settle(1)
    settle(0)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        settle(int(heaps[1][0][0] < heaps[0][0][0]))
    return best


def block_ways(rows: str, first: bool, last: bool) -> list[dict]:
    """The cheapest way through a block from each role before it to each role at its end."""
    out = []
    for entry in [""] if first else NEXT:
        for leave in [END] if last else NEXT:
            found = cheapest_way(rows, entry, ("", "a") if last else (leave,), last)
            if found:
                out.append({"entry": entry, "exit": leave, "cost": found[0], "edits": found[1], "roles": found[2]})
    return out


def join_ways(blocks: list[list[dict]]) -> list[dict]:
    """One way for each block, such that they fit together and cost least, and the number of turns ``before`` it.

    Edits of two ways through one block differ before either ends, so the
    first block in which two conversations differ tells which comes first.
    """
    to_end, choices = {END: 0}, []
    for ways in reversed(blocks):
        best: dict[str, tuple] = {}
        for n, way in enumerate(ways):
            if way["exit"] in to_end:
                option = way["cost"] + to_end[way["exit"]], way["edits"], n
                best[way["entry"]] = min(option, best.get(way["entry"], option))
        choices.append({entry: ways[n] for entry, (*_, n) in best.items()})
        to_end = {entry: cost for entry, (cost, *_) in best.items()}
    chosen, role, before = [], "", 0
    for options in reversed(choices):
        way = options[role]
        chosen.append({"before": before, "cost": way["cost"], "edits": way["edits"], "roles": way["roles"]})
        before += len(way["edits"]) - way["edits"].count("D")
        role = way["exit"]
    return chosen


def _block_ways(rows: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([block_ways(*x) for x in zip(rows, first, last)], dtype=object)


def _join_ways(blocks: pa.Array) -> pa.Array:
    return pa.array([join_ways(b) for b in blocks.to_pylist()])


def _identified(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``turns`` with the hashes ``h`` and ``g`` of what was said, and ``key`` of when and where."""
    said = f"coalesce(CAST(`{role}` AS STRING), ''), coalesce(CAST(`{text}` AS STRING), '')"
    rows = turns.selectExpr(
        f"`{conversation}` AS conversation",
        f"`{turn}` AS turn",
        f"coalesce(CAST(`{role}` AS STRING), '') AS role",
        f"coalesce(CAST(`{text}` AS STRING), '') AS text",
        f"xxhash64({said}) AS h",
        f"xxhash64({said}, 1) AS g",
    )
    return rows.withColumn("key", F.expr("xxhash64(conversation IS NULL, conversation, turn IS NULL, turn, g)"))


def _placed_rows(turns: DataFrame) -> DataFrame:
    """Every row without its text, with its faults and its place ``(part, local)`` in the order of all rows."""
    trimmed = r"trim(TRAILING ' \t\n\u000B\f\r' FROM text)"
    rows = turns.selectExpr(
        "conversation", "turn", "role", "h", "g", "key", f"{trimmed} = '' AS blank", f"right({trimmed}, 1) NOT IN ('.', '!', '?') AS cut",
        # Equal rows are told apart, so that any number of them can be spread over partitions.
        "monotonically_increasing_id() AS copy",
    )
    keys = [F.col("conversation").asc(), F.col("turn").asc_nulls_first(), *(F.col(c).asc() for c in ("role", "h", "g", "copy"))]
    ordered = order_rows(rows, keys).rows.withColumnsRenamed({"_part": "part", "_local": "local"}).drop("copy")
    firsts = ordered.groupBy("conversation", "h", "g").agg(F.min(F.struct("part", "local")).alias("at"))
    return ordered.join(firsts.selectExpr("at.part", "at.local", "true AS first"), ["part", "local"], "left").selectExpr(
        "*", "NOT blank AND first IS NULL AS repeated", "NOT blank AND first IS NOT NULL AND cut AS truncated"
    )


def _blocks(rows: DataFrame) -> DataFrame:
    """Blocks of each conversation's rows, with the cheapest ways through them and their number of illegal neighbours."""
    blocks = run(
        rows,
        f"""
        WITH coded AS (
          SELECT *, local div {BLOCK} AS block, IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x') AS initial FROM {{t}}
        ), grouped AS (
          SELECT conversation, part, block, array_sort(collect_list(struct(
                   local, initial, IF(blank OR repeated, '-', IF(truncated, upper(initial), initial)) AS code, role, key, h))) AS rows
          FROM coded GROUP BY conversation, part, block
        ), joined AS (
          SELECT *, array_join(rows.code, '') AS codes, lag(1) OVER w IS NULL AS first, lead(1) OVER w IS NULL AS last,
                 concat(coalesce(lag(rows[size(rows) - 1].initial) OVER w, ''), array_join(rows.initial, '')) AS initials
          FROM grouped WINDOW w AS (PARTITION BY conversation ORDER BY part, block)
        )
        SELECT conversation, part, rows[0].local AS start, rows, codes, first, last,
               size(filter(sequence(1, length(initials)), i -> i < length(initials) AND substr(initials, i, 2) NOT IN ('su', 'ua', 'au'))) AS illegal
        FROM joined
        """,
    )
    return blocks.withColumn("ways", F.pandas_udf(_block_ways, WAYS)("codes", "first", "last")).drop("codes", "first", "last")


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The faults and the repair of every conversation, and the turns of the repaired ones.

    The first table has, for each ``conversation``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` rows (each row's first
    fault counts), ``illegal`` (neighbours whose roles may not follow each
    other), the ``cost`` of the repair, and its edits in order as ``audit``:
    K(eep), R(erole), D(elete) and I(nsert). The second has ``conversation``,
    ``position``, ``edit``, ``role`` and ``text`` of every turn that remains.

    Rows count in order of ``turn``, null first; rows of one turn in order of
    their role and of a hash of their text. A null text is blank, a null role
    is none of the three. Other columns are left out.
    """
    checkpoint_root(turns.sparkSession)
    turns = _identified(turns, conversation, turn, role, text)
    rows = _placed_rows(turns).checkpoint()
    faults = rows.groupBy("conversation").agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0L)").alias("gaps"),
        *[F.count_if(c).alias(name) for c, name in (("blank", "blank"), ("repeated", "duplicate"), ("truncated", "truncated"))],
    )
    blocks = _blocks(rows).checkpoint()
    joined = blocks.groupBy("conversation").agg(
        F.sum("illegal").alias("illegal"), F.array_sort(F.collect_list(F.struct("part", "start", "ways"))).alias("blocks")
    )
    repairs = joined.select("conversation", "illegal", "blocks.part", "blocks.start", F.arrow_udf(_join_ways, CHOSEN)("blocks.ways").alias("way")).checkpoint()
    totals = repairs.selectExpr(
        "conversation AS of", "illegal", "aggregate(way.cost, 0L, (a, c) -> a + c) AS cost", "array_join(way.edits, '') AS audit"
    )
    report = faults.join(totals, F.col("conversation").eqNullSafe(F.col("of"))).drop("of")

    repaired = run(
        blocks,
        """
        WITH chosen AS (SELECT inline(arrays_zip(part, start, way)) FROM {repairs}),
        edits AS (
          SELECT conversation, explode(transform(sequence(1, length(way.edits)), i -> struct(
                   way.before + length(replace(left(way.edits, i), 'D', '')) AS position,
                   substr(way.edits, i, 1) AS edit, substr(way.roles, i, 1) AS role,
                   get(rows, length(replace(left(way.edits, i), 'I', '')) - 1) AS row))) AS e
          FROM {t} JOIN chosen USING (part, start)
        ), kept AS (
          SELECT conversation, e.position, e.edit,
                 CASE WHEN e.edit = 'K' THEN e.row.role WHEN e.role = 'u' THEN 'user' ELSE 'assistant' END AS role,
                 IF(e.edit = 'I', NULL, e.row.key) AS key, IF(e.edit = 'I', NULL, e.row.h) AS h
          FROM edits WHERE e.edit <> 'D'
        )
        SELECT conversation, position, edit, role, coalesce(text, '') AS text FROM kept LEFT JOIN {texts} USING (key, h)
        """,
        repairs=repairs,
        # Of equal rows of one turn, at most one is left.
        texts=turns.select("key", "h", "text").dropDuplicates(["key", "h"]),
    )
    return report, repaired
