"""Drawing documents that resemble a target corpus, by importance weights of hashed word runs.

Word runs of the documents and of the target are counted in a fixed number of
buckets. A bucket's gain is the logarithm of how much more common it is in the
target. A document's weight is the mean gain of its runs, and adding Gumbel
noise to the weights and taking the highest draws documents without
replacement in proportion to their importance.

Texts are worked on as bytes. One table of 256 entries puts letters in lower
case and blanks separators, ``bytes.split`` yields the words, and a run's
CRC-32 goes on from that of the run one word shorter. Each task adds its counts
up before anything is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root, table_path
from upliftkit.operators.ordering import order_rows

BUCKETS = 10_000

#: Words of the longest runs.
LONGEST = 1

#: A document with fewer words is not drawn.
LEAST_WORDS = 20

#: Percentage of the documents that are long enough to draw.
DRAWN = 10

#: What a gain of one natural logarithm counts.
UNIT = 1000

#: Digits, letters in lower case and all bytes of other letters stay, capital letters become small, the rest is blank.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def run_hashes(words: list[bytes], longest: int) -> Iterator[list[int]]:
    """CRC-32 of every run of 1, 2 and up to ``longest`` words, joined by single spaces."""
    hashes = list(map(crc32, words))
    yield hashes
    if longest > 1:
        following = [b" " + w for w in words]
        for n in range(1, longest):
            hashes = list(map(crc32, following[n:], hashes))
            yield hashes


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> dict[int, int]:
    """How many word runs of all texts fall in each bucket; at most ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for hashes in run_hashes(split_words(text), longest):
                    for value, n in Counter(hashes).items():
                        total[value % buckets] += n
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    counted = texts.select(F.col(text_col).cast("string").alias("text")).mapInPandas(count, "bucket long, n long")
    return dict(map(tuple, counted.groupBy("bucket").agg(F.sum("n")).collect()))


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Gain of each bucket in whole units; one is added to every count, so that each gain is finite."""
    all_source, all_target = (float(sum(counts.values()) + buckets) for counts in (source, target))
    return [
        math.floor(UNIT * math.log((target.get(b, 0) + 1) * all_source / ((source.get(b, 0) + 1) * all_target)))
        for b in range(buckets)
    ]


def document_weights(text: Column, gains: list[int], longest: int = LONGEST) -> Column:
    """Struct ``(n_words, n_features, weight)`` of a text column; a text without words has weight 0."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        table, rows = np.array(gains, dtype=np.int64), []
        for text in texts:
            words, n, total = split_words(text), 0, 0
            for hashes in run_hashes(words, longest):
                n += len(hashes)
                total += int(table[np.array(hashes, dtype=np.int64) % len(table)].sum())
            rows.append((len(words), n, total // n if n else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text.cast("string"))


def draw_documents(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    seed: int = 2024,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    drawn: int = DRAWN,
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every document; those drawn have a ``rank`` from 1.

    The noise comes from the seed and the id alone, so a rerun draws the same
    documents. Null texts have no words; a null id counts as an empty one, and
    repeated rows are drawn one by one. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(
        bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets), buckets
    )
    uniform = f"(CAST(conv(substr(sha2(concat('{int(seed)}:', coalesce(CAST(id AS STRING), '')), 256), 1, 8), 16, 10) AS BIGINT) + 0.5D) / 4294967296D"
    weighed = docs.select(F.col(id_col).alias("id"), document_weights(F.col(text_col), gains, longest).alias("w"))
    scored = weighed.selectExpr(
        "id", "w.n_features", "w.weight", f"w.weight + floor(-{UNIT}D * ln(-ln({uniform}))) AS score", f"w.n_words >= {LEAST_WORDS} AS long_enough"
    ).checkpoint()
    take = scored.where("long_enough").count() * drawn // 100
    ranked = order_rows(scored, [F.col("long_enough").desc(), F.col("score").desc(), F.col("id").asc()]).with_rank("place")
    return ranked.selectExpr("id", "n_features", "weight", "score", f"IF(place <= {take}, place, NULL) AS rank")


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's language, and the tenth that is drawn."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return draw_documents(docs, benchmark).withColumnRenamed("id", "doc_id")
