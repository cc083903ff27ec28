"""Mixing sources to target weights by weighted fair queueing.

Each source plays its documents in a shuffled order, over again when its
target is larger than the source. A play ends at a virtual time: the words its
source has played so far, divided by the source's target. Playing all sources
in the order of these times gives each its share of every stretch of the mix.
The mix ends where the budget of words is used up.

Running sums never pass through one task: rows are ordered in range
partitions, each partition adds up its own rows, and the totals of earlier
partitions come from a table with one row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root, table_path
from upliftkit.llm.words import sql_words
from upliftkit.operators.ordering import grouped_running, order_rows

#: Most times that a source may be played.
MOST_PLAYS = 3

#: Weights of the sources in code point order, repeating; rows without a source come last.
WEIGHTS = (1, 2, 3)


def source_targets(sources: DataFrame) -> DataFrame:
    """Share out the words of ``sources(source, source_size)`` by weight.

    Returns them with ``place`` (from 1) and ``target``. A target stops at
    ``MOST_PLAYS`` times its source, and what it leaves is shared among the
    others by weight. In the order of size by weight, the sources that stop
    come first, so one running sum finds the share where no other source stops.
    """
    weights = f"element_at(array({', '.join(f'{w}D' for w in WEIGHTS)}), CAST((place - 1) % {len(WEIGHTS)} + 1 AS INT))"
    text = f"""
    WITH placed AS (
      SELECT *, row_number() OVER (ORDER BY source ASC NULLS LAST) AS place FROM {{sources}}
    ),
    weighted AS (SELECT *, {weights} AS weight, {MOST_PLAYS}D * source_size AS most FROM placed),
    shares AS (
      SELECT *, (sum(source_size) OVER () - coalesce(sum(most) OVER before, 0)) / sum(weight) OVER after AS share
      FROM weighted
      WINDOW before AS (ORDER BY most / weight, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             after AS (ORDER BY most / weight, place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )
    SELECT source, source_size, place,
           least(most, weight * max(IF(share <= most / weight, share, 0D)) OVER ()) AS target
    FROM shares
    """
    return sources.sparkSession.sql(text, sources=sources)


def mix_plays(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0):
    """The documents with their sources' targets, and the plays of the mix in order.

    Returns two DataFrames. The first has, for each document, ``key``, ``id``,
    ``size`` (words), ``rows``, ``source_size`` and ``target``. The second has
    ``key``, ``play`` (from 0) and ``position`` for everything that the mix
    takes. Rows equal in id, text and source are one document that is played
    with all its ``rows``. A null text has no words; such documents belong to
    the mix when their turn comes before its end. Reruns give the same order.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.selectExpr(
        f"xxhash64(`{id_col}` IS NULL, `{id_col}`, `{source_col}` IS NULL, `{source_col}`, `{text_col}`) AS key",
        f"`{id_col}` AS id",
        f"`{source_col}` AS source",
        f"CAST(size({sql_words(f'`{text_col}`')}) AS BIGINT) AS size",
    )
    sized = sized.groupBy("key", "id", "source", "size").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    # One row for each source, which checkpoint() also keeps from being computed anew.
    targets = source_targets(sources).checkpoint()
    placed = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rows = placed.select(
        "key", "place", "source_size", "target", (F.col("size") * F.col("rows")).alias("words"), F.xxhash64("key", F.lit(seed)).alias("turn")
    )
    played = grouped_running(rows, ["place"], [F.col("turn").asc(), F.col("key").asc()], ("words",))
    plays = played.select(
        "*", F.expr(f"explode(sequence(0, CAST(least({MOST_PLAYS}, greatest(1, ceil(target / nullif(source_size, 0)))) AS INT) - 1)) AS play")
    ).select(
        "key", "play", "words", F.expr("coalesce((play * source_size + cum_words) / nullif(target, 0D), 0D)").alias("ends")
    )
    mix = order_rows(plays, [F.col("ends").asc(), F.col("key").asc(), F.col("play").asc()]).with_running(("words",), "position")
    budget = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    taken = mix.where(F.col("cum_words") <= F.lit(budget)).select("key", "play", "position")
    return placed.drop("place"), taken


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as they are played, in the order of the mix.

    Adds ``mix_position`` and ``mix_play``. All columns stay, whatever their
    names; a table that has one of these two already is refused.
    """
    if taken_names := {"mix_position", "mix_play"} & set(docs.columns):
        raise ValueError(f"The table has a column {min(taken_names)} already.")
    _, taken = mix_plays(docs, id_col, text_col, source_col, seed)
    key = F.expr(f"xxhash64(`{id_col}` IS NULL, `{id_col}`, `{source_col}` IS NULL, `{source_col}`, `{text_col}`)")
    taken = taken.select("key", F.col("position").alias("mix_position"), F.col("play").alias("mix_play"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(taken, "key").select("row.*", "mix_position", "mix_play")
    return rows.repartitionByRange("mix_position").sortWithinPartitions("mix_position")


def words_taken(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """For every row of ``docs``: its size, its source's size and target, and the words that the mix takes from it."""
    sized, taken = mix_plays(docs, id_col, text_col, source_col, seed)
    plays = taken.groupBy("key").agg(F.count(F.lit(1)).alias("plays"))
    return (
        sized.join(plays, "key", "left")
        .withColumn("_copy", F.expr("explode(sequence(1L, rows))"))
        .selectExpr("id", "size", "source_size", "target", "size * coalesce(plays, 0) AS taken")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes from it."""
    return words_taken(spark.read.parquet(table_path(data_dir, "documents"))).withColumnRenamed("id", "doc_id")
