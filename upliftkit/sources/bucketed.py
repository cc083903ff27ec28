"""Tables stored in buckets of one key, so that joins on it move no rows.

A join on a key sends all rows of both tables through the network, each time
it runs. Stored in the same number of buckets by that key, both tables are in
place already: each task joins one bucket of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upliftkit.config import scratch_path

#: Rows of a bucket that one task can sort and join in memory.
BUCKET_ROWS = 20_000_000


def bucket_count(df: DataFrame) -> int:
    """Buckets for tables that are joined with ``df``: enough for its rows, and for the cluster's parallelism."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // BUCKET_ROWS))


def stored_version(df: DataFrame) -> str:
    """A name for the present files of a table read from files; it changes whenever one is added, removed or rewritten.

    Only the files' names, sizes and times are read, no column.
    """
    file = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    files = df.selectExpr(f"{file} AS file").distinct()
    n, total = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38, 0)"))).first()
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{n} {total}").hex


def in_buckets(df: DataFrame, name: str, key: str, buckets: int, source: DataFrame | None = None) -> DataFrame:
    """The rows of ``df``, stored in ``buckets`` buckets by ``key`` and sorted by it within each.

    The session's catalog holds the table under ``name``, the version of the
    files of ``source`` (``df`` if not given) and the number of buckets. It is
    written when the catalog has none for these yet, so new data gets a new
    table; older ones stay until they are dropped (``DROP TABLE``). A table
    enters the catalog once it is whole: an interrupted save is written anew.
    ``df`` should be the same selection of ``source`` for the same ``name``.
    """
    spark = df.sparkSession
    table = f"{name}_{stored_version(df if source is None else source)}_{buckets}"
    if not spark.catalog.tableExists(table):
        # One task for each bucket, which writes a single file.
        placed = df.repartition(buckets, key)
        placed.write.bucketBy(buckets, key).sortBy(key).option("path", scratch_path(spark, name)).saveAsTable(table)
    return spark.table(table)
