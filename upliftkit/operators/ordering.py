"""Exact global ranks and running sums without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here the rows are range-partitioned on the full sort key (which includes a
unique tie-breaker, so even a score shared by a third of the rows is split
across partitions), sorted within each partition, and checkpointed so that
every later pass sees the same partitions. A rank is then the partition's
offset (the row count of all earlier partitions, from a table with one row
per partition, broadcast with a bound proven by construction) plus the row's
position inside its partition. Running sums work the same way: a window
*inside* each range partition plus the partition's offset.

Prefix sums at a handful of cutoff ranks need no per-row running sums at
all: each row is assigned the index of the cutoff interval it falls in,
sums are aggregated per interval (partial aggregation, nothing but a few rows
per task is shuffled) and accumulated over the small interval table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_part"
_LOCAL = "_local"
_MASK = (1 << 33) - 1


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _exclusive(col: str, w: Window) -> Column:
    return F.coalesce(F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")


@dataclass
class Ordered:
    """Rows in global order, checkpointed, with ``_part`` and ``_local`` positions."""

    rows: DataFrame

    def offsets(self, sum_cols=()) -> DataFrame:
        """One row per range partition with the totals of all earlier partitions."""
        totals = self.rows.groupBy(_PART).agg(
            F.count(F.lit(1)).alias("_n"), *[F.sum(c).cast("long").alias(f"_t_{c}") for c in sum_cols]
        )
        w = Window.orderBy(_PART)
        return totals.select(
            _PART,
            "_n",
            _exclusive("_n", w).alias("_off_n"),
            *[_exclusive(f"_t_{c}", w).alias(f"_off_{c}") for c in sum_cols],
        )

    def total_rows(self) -> int:
        return int(self.rows.count())

    def with_rank(self, rank_col: str = "rank") -> DataFrame:
        """Rows with a 1-based global rank; helper columns dropped."""
        off = F.broadcast(self.offsets().select(_PART, "_off_n"))
        out = self.rows.join(off, _PART).withColumn(rank_col, F.col("_off_n") + F.col(_LOCAL) + F.lit(1))
        return out.drop(_PART, _LOCAL, "_off_n")

    def with_running(self, sum_cols, rank_col: str = "rank", prefix: str = "cum_") -> DataFrame:
        """Rows with global rank and inclusive running sums of ``sum_cols``.

        The window is partitioned by range partition, so each task sorts only
        its own, already ordered, slice.
        """
        off = F.broadcast(self.offsets(sum_cols).drop("_n"))
        inside = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = self.rows.select("*", *[F.sum(c).over(inside).alias(f"_run_{c}") for c in sum_cols])
        out = out.join(off, _PART).withColumn(rank_col, F.col("_off_n") + F.col(_LOCAL) + F.lit(1))
        for c in sum_cols:
            out = out.withColumn(f"{prefix}{c}", (F.col(f"_off_{c}") + F.col(f"_run_{c}")).cast("long"))
        drop = [_PART, _LOCAL, "_off_n"] + [f"_off_{c}" for c in sum_cols] + [f"_run_{c}" for c in sum_cols]
        return out.drop(*drop)


def order_rows(df: DataFrame, order_by: list[Column], num_partitions: int | None = None) -> Ordered:
    """Order ``df`` globally by ``order_by``, which must be a total order.

    The ordered rows are checkpointed to the session's shared checkpoint
    folder, so their partitions and positions stay fixed for every later use.
    """
    from upliftkit.config import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = num_partitions or default_partitions(df)
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    pos = F.monotonically_increasing_id()
    ordered = ordered.withColumn("_pos", pos).select(
        "*", F.shiftright(F.col("_pos"), 33).alias(_PART), F.col("_pos").bitwiseAND(F.lit(_MASK)).alias(_LOCAL)
    ).drop("_pos")
    return Ordered(ordered.checkpoint(eager=True))


def _group_starts(ordered: Ordered, group_cols, sum_cols) -> DataFrame:
    groups = ordered.rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_g_n"), *[F.sum(c).cast("long").alias(f"_g_{c}") for c in sum_cols]
    )
    w = Window.orderBy(*[F.col(g).asc() for g in group_cols])
    return groups.select(
        *group_cols,
        F.col("_g_n").alias("_size"),
        _exclusive("_g_n", w).alias("_s_n"),
        *[_exclusive(f"_g_{c}", w).alias(f"_s_{c}") for c in sum_cols],
    )


def grouped_running(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    sum_cols: tuple[str, ...],
    rank_col: str = "rank",
    prefix: str = "cum_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Per-group 1-based rank and inclusive running sums, in ``order_by`` order within each group.

    One global ordering by ``(group_cols, order_by)``; each group's start is
    subtracted using a table with one row per group, which adaptive execution
    broadcasts when it is small.
    """
    keys = [F.col(g).asc() for g in group_cols] + list(order_by)
    ordered = order_rows(df, keys, num_partitions)
    rows = ordered.with_running(sum_cols, rank_col, prefix) if sum_cols else ordered.with_rank(rank_col)
    if not group_cols:
        return rows
    starts = _group_starts(ordered, group_cols, sum_cols).drop("_size")
    out = rows.join(starts, group_cols)
    out = out.withColumn(rank_col, F.col(rank_col) - F.col("_s_n"))
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"{prefix}{c}") - F.col(f"_s_{c}"))
    return out.drop("_s_n", *[f"_s_{c}" for c in sum_cols])


def prefix_sums_at(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    sum_cols: tuple[str, ...],
    cut_spec: list[tuple[str, int, str]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Sums of ``sum_cols`` over the first ``k`` rows of each group, for chosen ``k``.

    ``cut_spec`` lists ``(kind, pct, rule)`` where ``rule`` is SQL text giving
    the cutoff from ``{n}``, the group's row count. Output:
    ``(group..., kind, pct, k, cum_<c>...)``; a cutoff of 0 or less sums
    nothing. Each row is given the index of the cutoff interval it falls in
    (the number of its group's cutoffs below its rank), sums are aggregated
    per interval, and each cutoff adds up the intervals below it: no row is
    shuffled, and the joined tables hold one row per range partition, group
    or cutoff. The per-partition offsets are broadcast (their size is the
    partition count); the per-group tables are left to adaptive execution,
    which broadcasts them once it has measured them.
    """
    from upliftkit.functions.sql import lit, q, run

    given = list(group_cols)
    if not given:
        df = df.withColumn("_g", F.lit(0))
    groups = given or ["_g"]
    keys = [F.col(g).asc() for g in groups] + list(order_by)
    ordered = order_rows(df, keys, num_partitions)
    g_list = ", ".join(q(g) for g in groups)

    def g_join(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{q(g)} <=> {b}.{q(g)}" for g in groups)

    spec = "array(" + ", ".join(
        f"named_struct('kind', {lit(kind)}, 'pct', {int(pct)}, 'k', CAST({rule.format(n='_size')} AS BIGINT))"
        for kind, pct, rule in cut_spec
    ) + ")"
    sums = ", ".join(f"CAST(sum({q(c)}) AS BIGINT) AS {q(c)}" for c in sum_cols)
    cums = ", ".join(
        f"CAST(IF(w.k <= 0, 0, coalesce(sum(i.{q(c)}), 0)) AS BIGINT) AS {q('cum_' + c)}" for c in sum_cols
    )
    out_groups = ", ".join(f"w.{q(g)}" for g in given)
    text = f"""
    WITH parts AS (SELECT _part, count(1) AS _n FROM {{t}} GROUP BY _part),
    offsets AS (
      SELECT _part, coalesce(sum(_n) OVER (ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _off
      FROM parts
    ),
    sizes AS (SELECT {g_list}, count(1) AS _size FROM {{t}} GROUP BY {g_list}),
    cuts AS (
      SELECT {g_list}, _spec, array_sort(array_distinct(transform(_spec, x -> x.k))) AS _cuts,
             coalesce(sum(_size) OVER (ORDER BY {g_list} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _s
      FROM (SELECT *, {spec} AS _spec FROM sizes)
    ),
    ranked AS (
      SELECT /*+ BROADCAST(o) */ r.*, o._off + r._local + 1 - c._s AS _rank, c._cuts
      FROM {{t}} r JOIN offsets o ON r._part = o._part JOIN cuts c ON {g_join('r', 'c')}
    ),
    intervals AS (
      SELECT {g_list}, _idx, {sums}
      FROM (SELECT *, size(filter(_cuts, x -> x < _rank)) AS _idx FROM ranked)
      GROUP BY {g_list}, _idx
    ),
    wanted AS (
      SELECT {g_list}, s.kind, s.pct, s.k, array_position(_cuts, s.k) - 1 AS _j
      FROM cuts LATERAL VIEW inline(_spec) s AS kind, pct, k
    )
    SELECT {out_groups + ', ' if given else ''}w.kind, w.pct, w.k, {cums}
    FROM wanted w LEFT JOIN intervals i ON {g_join('w', 'i')} AND i._idx <= w._j
    GROUP BY {', '.join([f'w.{q(g)}' for g in groups] + ['w.kind', 'w.pct', 'w.k'])}
    """
    return run(ordered.rows, text)
