"""Passages that repeat from document to document: seed and extend.

A repeat is a run of at least ``MIN_WORDS`` words that also stands in a
document with a smaller id. Comparing every such window of every text would
shuffle a row for each word, so the work starts from seeds:

1. *Seed.* Each window is represented by its anchor, the five-word run with
   the smallest hash in it (winnowing). Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so there is about one row for
   five words. Documents are joined on these anchors, and only places whose
   anchor stands in several documents go on.
2. *Extend.* The match at an anchor is first extended both ways as far as the
   windows around it reach. Where an earlier document has all these words, they
   are decided at once. Only where documents continue differently around an
   anchor are its windows compared one by one. Windows found in an earlier
   document are joined where they touch or overlap, which gives the maximal
   repeats.

Before each shuffle a task settles what its own batch can tell: an anchor or
window seen in several of the batch's documents is sent once, however common
it is. Rows of a passage that a third of all documents share thus never meet
in one task; there is at most one for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import table_path
from upliftkit.llm.words import hash_all, hash_runs, mix, roll, split_words

#: Shortest repeat, in words.
MIN_WORDS = 13

#: Words of an anchor.
ANCHOR_WORDS = 5


#: A run of windows is one number: first window << 32 | number of windows << 2 | flags.
FOUND_EARLIER, CONTINUES_DIFFERENTLY = 2, 1


def _anchors(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor, a hash of all the run's words, its first window and number of windows."""
    words = hash_all(split_words(text))
    low = mix(roll(words, ANCHOR_WORDS), 1)
    left, size = min_words - ANCHOR_WORDS + 1, 1
    done = None
    while left and len(low):
        if left & 1:
            done = (low, size) if done is None else (np.minimum(done[0][: len(low) - done[1]], low[done[1] :]), done[1] + size)
        left >>= 1
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if done is None or left or not len(done[0]):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchors = done[0]
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    count = np.diff(np.append(starts, len(anchors)))
    return anchors[starts], hash_runs(words, starts, starts + count + min_words - 1), starts, count


def _range(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and the largest value of its group."""
    if not len(groups):
        return values, values
    order = np.argsort(groups)
    ordered = groups[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    size = np.diff(np.append(first, len(ordered)))
    low, high = np.empty_like(values), np.empty_like(values)
    low[order] = np.repeat(np.minimum.reduceat(values[order], first), size)
    high[order] = np.repeat(np.maximum.reduceat(values[order], first), size)
    return low, high


def _seeds(min_words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            found = [_anchors(t.as_py(), min_words) for t in batch.column(2)]
            at = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchors, runs, starts, windows = (np.concatenate([f[i] for f in found]) for i in range(4))
            own = ids[at]
            earlier = own > _range(runs, own)[0]
            (first, last), (low, high) = _range(anchors, own), _range(anchors, runs)
            differs = (first < last) & (low < high)
            # The first document stands for its anchor; others that continue differently meet only their equals.
            key = np.where(own > first, runs, anchors)
            sent = np.flatnonzero(~earlier)
            # Runs with an earlier copy in this batch are decided; neighbours leave as one, and go anywhere.
            known = np.flatnonzero(earlier)
            head = known[np.flatnonzero(np.append(True, (np.diff(known) != 1) | (np.diff(at[known]) != 0)))] if len(known) else known
            joined = np.add.reduceat(windows[known], np.searchsorted(known, head)) if len(known) else known
            apart = mix(anchors[head] ^ own[head].astype(np.uint64), 2)
            place = np.concatenate(
                [starts[sent] << 32 | windows[sent] << 2 | differs[sent] * CONTINUES_DIFFERENTLY, starts[head] << 32 | joined << 2 | FOUND_EARLIER]
            )
            rows = np.concatenate([sent, head])
            columns = [np.concatenate([key[sent], apart]).view(np.int64), np.concatenate([runs[sent], apart]).view(np.int64)]
            columns += [own[rows], copies[at[rows]], place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "run", "id", "copy", "place"])

    return of


def _windows(min_words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            hashes, at, starts, earlier = [], [], [], []
            for n, (text, places) in enumerate(zip(batch.column(2), batch.column(3))):
                places = np.unique(places.values.to_numpy())
                first, count, found = places >> 32, (places & 0xFFFFFFFF) >> 2, places & FOUND_EARLIER > 0
                own = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                found = np.repeat(found, count)
                hashes.append(np.zeros(len(own), np.uint64) if found.all() else roll(hash_all(split_words(text.as_py())), min_words)[own])
                starts.append(own)
                earlier.append(found)
                at.append(np.full(len(own), n))
            hashes, at, starts, earlier = (np.concatenate(x) for x in (hashes, at, starts, earlier))
            compared = np.flatnonzero(~earlier)
            own = ids[at[compared]]
            earlier[compared] = own > _range(hashes[compared], own)[0]
            open_ = np.flatnonzero(~earlier)
            # Windows with a known earlier copy are decided; they leave as joined passages.
            known = np.flatnonzero(earlier)
            new = np.flatnonzero(np.append(True, (np.diff(starts[known]) != 1) | (np.diff(at[known]) != 0))) if len(known) else known
            size = np.diff(np.append(new, len(known)))
            head = known[new]
            apart = mix(ids[at[head]].astype(np.uint64) ^ mix(starts[head].astype(np.uint64)), 3)
            columns = [
                np.concatenate([hashes[open_], apart]).view(np.int64),
                np.concatenate([ids[at[open_]], ids[at[head]]]),
                np.concatenate([copies[at[open_]], copies[at[head]]]),
                np.concatenate([starts[open_], starts[head]]).astype(np.int32),
                np.concatenate([np.full(len(open_), min_words), size + min_words - 1]).astype(np.int32),
                np.arange(len(open_) + len(head)) >= len(open_),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "id", "copy", "start", "words", "known"])

    return of


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept, spans = [], [], [], []
        for text, repeats in zip(batch.column(1), batch.column(2)):
            words = split_words(text.as_py())
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if repeats.is_valid:
                start, count = (repeats.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(gone, start, 1)
                np.add.at(gone, start + count, -1)
            covered = np.cumsum(gone)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]))).tolist()
            spans.append([{"start": a, "words": b - a} for a, b in zip(edges[::2], edges[1::2])])
            keep = [0, *edges, len(words)]
            kept.append(b" ".join([w for a, b in zip(keep[::2], keep[1::2]) for w in words[a:b]]).decode())
            sizes.append(len(words))
            removed.append(int(covered.sum()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(kept, pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))),
            ],
            ["id", "n_words", "n_removed", "kept_text", "repeats"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Take out every passage that a document with a smaller id also holds.

    Returns for every row ``id``, ``n_words``, ``n_removed``, ``kept_text``
    (the words left, joined by single spaces) and ``repeats`` (start and
    length, in words, of each removed passage). All passages are judged on the
    texts as given. A null text has no words. A row without an id keeps all of
    its text and is no earlier copy for others. Rows that share an id are one
    place in the order: they do not remove each other's passages.
    """
    # Rows that share an id are told apart by their text. Ids are mostly unique, and then no shuffled row need carry that.
    shared_ids = docs.groupBy(id_col).count().where(F.col(id_col).isNotNull() & (F.col("count") > 1))
    copy = {} if shared_ids.isEmpty() else {"copy": F.hash(text_col)}
    keys = ["id", *copy]
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        *[c.alias(name) for name, c in copy.items()],
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    # Both joins below read these rows in one and the same partitioning, so the texts are shuffled once.
    placed = texts.where("id IS NOT NULL")
    told_apart = F.col("copy") if copy else F.lit(0).alias("copy")
    seeds = placed.select("id", told_apart, "text").mapInArrow(_seeds(min_words), "anchor long, run long, id long, copy int, place long")
    seeds = seeds.select("anchor", "run", *keys, "place").repartition("anchor").sortWithinPartitions("anchor", "run")
    earlier = f"place & {FOUND_EARLIER} > 0 OR min(id) OVER (PARTITION BY anchor, run) < id AS earlier"
    differs = f"""max(place & {CONTINUES_DIFFERENTLY}) OVER (PARTITION BY anchor) > 0
        OR min(id) OVER (PARTITION BY anchor) < max(id) OVER (PARTITION BY anchor)
        AND min(run) OVER (PARTITION BY anchor) < max(run) OVER (PARTITION BY anchor) AS differs"""
    seeds = seeds.selectExpr(*keys, "place", earlier, differs).where("earlier OR differs")
    seeds = seeds.selectExpr(*keys, f"place >> 2 << 2 | IF(earlier, {FOUND_EARLIER}, 0) AS place")
    places = seeds.groupBy(*keys).agg(F.collect_list("place").alias("places"))
    windows = placed.join(places, keys).select("id", told_apart, "text", "places")
    windows = windows.mapInArrow(
        _windows(min_words), "window long, id long, copy int, start int, words int, known boolean"
    )
    windows = windows.selectExpr(*keys, "start", "words", "known OR min(id) OVER (PARTITION BY window) < id AS known")
    repeats = windows.where("known").groupBy(*keys).agg(F.collect_list(F.struct("start", "words")).alias("repeats"))
    cut = placed.join(repeats, keys, "left").select("id", "text", "repeats")
    whole = texts.where("id IS NULL").select("id", "text", F.lit(None).cast("array<struct<start: int, words: int>>").alias("repeats"))
    return cut.unionByName(whole).mapInArrow(
        _cut, "id long, n_words long, n_removed long, kept_text string, repeats array<struct<start: int, words: int>>"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats, and a digest of the text that is left."""
    found = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
