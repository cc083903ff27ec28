"""Near-duplicate documents by SimHash, with pivot distance tables to reject unrelated pairs.

A document's fingerprint has bit i set when more than half of its shingles'
hashes have it set, so texts that share most shingles differ in few bits.
Finding all fingerprints within ``max_bits`` of each other takes three steps:

1. *Propose.* Cut the 64 bits into ``max_bits + shared`` blocks. Two
   fingerprints that differ in at most ``max_bits`` bits agree on at least
   ``shared`` blocks, so grouping by every choice of ``shared`` blocks misses
   no pair and brings few unrelated ones together.
2. *Discard by pivots.* The Hamming distances to a set of reference
   fingerprints are computed once per fingerprint. By the triangle inequality
   they differ by at most the distance of the pair, so a pair with a larger
   coordinate difference is discarded.
3. *Verify* the survivors by their exact bit distance.

Only distinct fingerprints take part, so any number of copies costs one row.
Inside a group, links are sought only to fingerprints not yet reached, so a
group of n near copies gives at most n - 1 links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root, table_path
from upliftkit.llm.components import connected_components
from upliftkit.llm.words import hash_all, mix, split_words

#: Members of a group that are compared in one task; larger groups are split into pairs of such parts.
GROUP_PART = 4096

#: Reference fingerprints.
PIVOTS = mix(np.arange(16, dtype=np.uint64), 7)

#: For each value of a byte, its bits from the lowest to the highest.
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the ``shingle``-word shingles of ``text``, ASCII letters lower-cased; 0 without words."""
    words = [w.lower() for w in split_words(text)]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    last = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, last, 65536):
        to = min(last, at + 65536)
        hashes = hash_all([joined[a:b] for a, b in zip(starts[at:to], ends[min(shingle, len(words)) - 1 + at :])])
        columns = hashes.view(np.uint8).reshape(-1, 8)
        for i in range(8):
            counts[8 * i : 8 * i + 8] += np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > last).tolist()))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is the 64 bits as a signed number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("t"))
    return rows.mapInArrow(of, "id long, fingerprint long")


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints that chains of at most ``max_bits`` steps join."""
    pivots = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    rest, links = np.arange(len(prints)), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            close = np.abs(pivots[rest] - pivots[x]).max(axis=1) <= max_bits
            close[close] = np.bitwise_count(prints[rest[close]] ^ prints[x]) <= max_bits
            links += [(int(prints[x]), int(prints[y])) for y in rest[close]]
            reached += rest[close].tolist()
            rest = rest[~close]
    return links


def near_links(prints: DataFrame, max_bits: int = 3, shared: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join exactly those within ``max_bits`` bits, directly or in steps."""
    edges = np.linspace(0, 64, max_bits + shared + 1).round().astype(int).tolist()
    blocks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, shared)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch.column(0):
                found += _spanning_links(members.values.to_numpy().view(np.uint64), max_bits)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    keys = ", ".join(f"fingerprint & {m}L" if m != -(2**63) else f"fingerprint & (-{2**63 - 1}L - 1L)" for m in signed)
    grouped = prints.select("fingerprint", F.expr(f"posexplode(array({keys})) AS (choice, agreed)"))
    grouped = grouped.selectExpr("*", "count(*) OVER (PARTITION BY choice, agreed) AS n").where("n > 1")
    # A group of one part meets itself; otherwise each part meets every part, itself included.
    parts = f"CAST(ceil(n / {GROUP_PART}) AS INT)"
    own = f"CAST(pmod(xxhash64(fingerprint), {parts}) AS INT)"
    split = grouped.select(
        "fingerprint", "choice", "agreed", F.expr(own).alias("own"), F.expr(f"explode(sequence(0, {parts} - 1))").alias("other")
    )
    split = split.select("fingerprint", "choice", "agreed", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    met = split.repartition("choice", "agreed", "i", "j").groupBy("choice", "agreed", "i", "j")
    members = met.agg(F.collect_list("fingerprint").alias("members")).select("members").where("size(members) > 1")
    return members.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns ``id``, ``fingerprint`` and ``component_id``, the smallest id of
    the group, for every row. A null text counts as a text without words:
    its fingerprint is zero, which links like any other. Rows that repeat an
    id are kept; a null id stays null and never names a group that has others.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(smallest, "root").drop("root")
    return rows.join(named, "fingerprint", "left").select("id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each group the row with the smallest id stays.

    Rows without an id are never dropped, since nothing tells them apart;
    of rows that repeat an id, one stays.
    """
    found = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle, max_bits)
    kept = found.where("id = component_id").groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    rows = docs.join(kept.withColumnRenamed("id", "_kept"), F.col(id_col) == F.col("_kept"))
    once = rows.where("_rows = 1").select(docs.columns)
    again = rows.where("_rows > 1").select(docs.columns).dropDuplicates([id_col])
    return once.unionByName(again).unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
