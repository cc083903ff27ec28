"""Benchmark items inside training documents, found despite small edits.

An item may be copied with up to ``1 / EDIT_SHARE`` of its characters changed.
With an error budget of e edits the item is cut into e + 1 pieces: e edits
cannot touch all of them, so at least one piece stands in the document
unchanged. One Aho-Corasick automaton finds all pieces of all items in a
single pass over the text. Around each hit, Myers' bit-parallel algorithm
computes the least edit distance between the whole item and any passage there.

Items and documents are compared as lower-case words joined by single spaces,
so case, punctuation and line breaks do not count as edits. The spaces before
and behind an item belong to it, so a short one is not found inside a word.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root, table_path

#: One edit is allowed for each so many characters of an item.
EDIT_SHARE = 15

#: Characters of items that are matched at once; a larger benchmark is worked through in blocks of this size.
BLOCK_CHARS = 4_000_000

LEAKS = "array<struct<item_id: bigint, edits: int>>"

_BETWEEN = re.compile(r"\W+")


def plain(text: str | None) -> str:
    """Lower-case words joined by single spaces."""
    return _BETWEEN.sub(" ", text.lower()).strip() if text else ""


def least_edits(masks: dict[str, int], length: int, text: str) -> int:
    """Edit distance of a pattern to the closest substring of ``text`` (Myers 1999).

    ``masks`` has, for each character of the pattern, the bits of its places.
    The vertical differences of a column of the distance table are held in two
    integers, so a column costs a few operations on whole numbers.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, edits, best = full, 0, length, length
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        best = min(best, edits)
        right_up = right_up << 1 & full
        right_down = right_down << 1 & full
        up = right_down | (full & ~((diagonal | same | down) | right_up))
        down = right_up & (diagonal | same | down)
    return best


class ItemMatcher:
    """Finds ``items`` (id, plain text) in plain text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.pieces = [], ahocorasick.Automaton()
        at: dict[str, list[tuple[int, int]]] = {}
        for n, (item_id, text) in enumerate(items):
            budget = len(text) // EDIT_SHARE
            text = f" {text} "
            masks: dict[str, int] = {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            self.items.append((item_id, len(text), budget, masks))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                at.setdefault(text[a:b], []).append((n, a))
        for piece, places in at.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """Each item that ``text`` holds within its error budget, with its least number of edits."""
        if not self.items:
            return []
        text = f" {text} "
        starts: dict[int, set[int]] = {}
        for end, (size, places) in self.pieces.iter(text):
            for n, offset in places:
                starts.setdefault(n, set()).add(end + 1 - size - offset)
        found = []
        for n, at in starts.items():
            item_id, length, budget, masks = self.items[n]
            best, done = budget + 1, -length
            for start in sorted(at):
                # Passages whose starts lie within the budget of each other are searched together.
                if start > done:
                    done = start + budget
                    passage = text[max(0, start - budget) : max(0, done + length + budget)]
                    best = min(best, least_edits(masks, length, passage))
            if best <= budget:
                found.append((item_id, best))
        return sorted(found)


@lru_cache(maxsize=2)
def _matcher(items: Broadcast) -> ItemMatcher:
    return ItemMatcher(items.value)


def _leaks(items: Broadcast, text: Column) -> Column:
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        matcher = _matcher(items)
        return pd.Series([[{"item_id": i, "edits": e} for i, e in matcher.find(plain(t))] for t in texts], dtype=object)

    # Spark would search each text again for every filter on the result; it never repeats a nondeterministic function.
    return leaks.asNondeterministic()(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", leaks_col: str = "leaks") -> DataFrame:
    """``docs`` with a column ``leaks_col``: the benchmark items inside each text, and their edits.

    The benchmark goes to the executors in blocks of at most about
    ``BLOCK_CHARS`` characters; usually there is one. With more, each block
    reads the texts and keeps only what it finds, and the findings are joined
    to the rows at the end. Items with a null or wordless text match nothing,
    and equal items are each reported. A null or empty document text holds no
    item. All columns stay; a table that has a ``leaks_col`` already is refused.
    """
    if leaks_col in docs.columns:
        raise ValueError(f"The table has a column {leaks_col} already; choose another leaks_col.")
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    text = F.col(text_col).cast("string")

    def block_leaks(block: int) -> Column:
        own = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).distinct().collect()
        return _leaks(spark.sparkContext.broadcast([(i, p) for i, t in own if (p := plain(t))]), text)

    if blocks == 1:
        return docs.withColumn(leaks_col, block_leaks(0))
    # Equal texts hold the same items, so a digest of the text stands for its rows.
    digest = F.sha2(text, 256)
    found = None
    checkpoint_root(spark)
    for block in range(blocks):
        hits = docs.select(digest.alias("digest"), block_leaks(block).alias("found")).where("size(found) > 0")
        # Ends this block's work before the next automaton is built.
        hits = hits.dropDuplicates(["digest"]).checkpoint()
        found = hits if found is None else found.union(hits)
    found = found.groupBy("digest").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest")).join(found, "digest", "left")
    return rows.select("row.*", F.coalesce("found", F.expr(f"CAST(array() AS {LEAKS})")).alias(leaks_col))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item, with all their columns, whatever their names."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return with_leaks(rows, benchmark).where("size(leaks) = 0").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits between them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return with_leaks(docs, benchmark).select("doc_id", F.expr("inline(leaks)"))
