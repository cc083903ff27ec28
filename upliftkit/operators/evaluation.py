"""Targeting evaluation on a scored holdout: ranks, bins, Qini curves, policies, ROC AUC.

Input rows carry ``unit_id``, ``treatment``, ``conversion`` and ``score``
(``p_treated - p_control``; per-arm AUC also needs both probabilities). The
ranking is by score descending, then ``unit_id`` ascending, so every rank is
unique and the result does not depend on partitioning.

Notation: in the top ``k`` rows, ``n_t`` / ``n_c`` count treated and control
users and ``y_t`` / ``y_c`` their conversions. The Qini measure (Radcliffe,
2007) is ``Q(k) = y_t - y_c * n_t / n_c``, with the control term 0 when there
are no controls, and ``Q(0) = 0``.

Every operator accepts ``group_cols`` so several model versions are evaluated
in one pass over one global ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upliftkit.functions.sql import run
from upliftkit.operators.holdout import HOLDOUT_SQL_CTE
from upliftkit.operators.ordering import grouped_running, order_rows, prefix_sums_at



def rank_order() -> list[Column]:
    """Score descending, then ``unit_id`` ascending: a total order."""
    return [F.col("score").desc(), F.col("unit_id").asc()]

QINI_PCTS = tuple(range(10, 101, 10))
POLICY_PCTS = (5, 10, 20, 30, 50, 100)
_IND = ("nt", "nc", "yt", "yc")


def qini_value(nt: Column, nc: Column, yt: Column, yc: Column) -> Column:
    """``y_t - y_c * n_t / n_c``; the control term is 0 without controls."""
    control = F.when(nc > 0, F.try_divide(yc.cast("double") * nt.cast("double"), nc.cast("double")))
    return yt.cast("double") - F.coalesce(control, F.lit(0.0))


def _indicators(scored: DataFrame, group_cols) -> DataFrame:
    t, y = F.col("treatment"), F.col("conversion")
    return scored.select(
        *group_cols,
        "unit_id",
        "score",
        (t == 1).cast("long").alias("nt"),
        (t == 0).cast("long").alias("nc"),
        ((t == 1) & (y == 1)).cast("long").alias("yt"),
        ((t == 0) & (y == 1)).cast("long").alias("yc"),
    )


def ranked_prefix(scored: DataFrame, group_cols=(), num_partitions: int | None = None) -> DataFrame:
    """Every row with its rank and the inclusive prefix counts ``cum_nt, cum_nc, cum_yt, cum_yc``."""
    group_cols = list(group_cols)
    return grouped_running(
        _indicators(scored, group_cols), group_cols, rank_order(), _IND, num_partitions=num_partitions
    )


def rank_by_uplift(scored: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``(unit_id, score, rank)``: 1..N by score descending, then ``unit_id``."""
    ordered = order_rows(scored.select("unit_id", "score"), rank_order(), num_partitions)
    return ordered.with_rank("rank").select("unit_id", "score", "rank")


def bin_of_rank(rank: Column, n: int, n_bins: int) -> Column:
    """``max(1, ceil((r - 1) * B / (N - 1)))`` in integer arithmetic; 1 when N = 1.

    These are quantile cuts on the rank: with N = 2,795,919 and five bins the
    sizes are 559184, 559184, 559183, 559184, 559184.
    """
    if n <= 1:
        return F.lit(1).cast("int")
    # ceil(a / b) = (a + b - 1) div b for a >= 0, with b = N - 1.
    numerator = (rank - F.lit(1)) * F.lit(n_bins) + F.lit(n - 2)
    return F.greatest(F.lit(1), _div_col(numerator, n - 1)).cast("int")


def uplift_bins(scored: DataFrame, n_bins: int = 5, num_partitions: int | None = None) -> DataFrame:
    """``(unit_id, rank, bin)``: equal-count bins, bin 1 holding the highest uplift."""
    ordered = order_rows(scored.select("unit_id", "score"), rank_order(), num_partitions=num_partitions)
    n = ordered.total_rows()
    ranked = ordered.with_rank("rank")
    return ranked.select("unit_id", "rank", bin_of_rank(F.col("rank"), n, n_bins).alias("bin"))


def uplift_by_bin(scored: DataFrame, n_bins: int = 5, num_partitions: int | None = None) -> DataFrame:
    """``(decile, users, treated_conversion_rate, control_conversion_rate, realized_uplift)``.

    Rates are percentages of each arm's users in the bin (null when the arm
    is absent); the difference is taken unrounded, then all three are rounded
    half away from zero to 3 decimals.
    """
    ordered = order_rows(
        scored.select("unit_id", "score", "treatment", "conversion"), rank_order(), num_partitions=num_partitions
    )
    n = ordered.total_rows()
    return _rates_by_bin(ordered.with_rank("rank").withColumn("bin", bin_of_rank(F.col("rank"), n, n_bins)))


def _rates_by_bin(ranked: DataFrame) -> DataFrame:
    t, y = F.col("treatment"), F.col("conversion")
    agg = ranked.groupBy("bin").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(t == 1).alias("_nt"),
        F.count_if((t == 1) & (y == 1)).alias("_yt"),
        F.count_if(t == 0).alias("_nc"),
        F.count_if((t == 0) & (y == 1)).alias("_yc"),
    )
    tr = F.try_divide(F.lit(100.0) * F.col("_yt"), F.col("_nt").cast("double"))
    cr = F.try_divide(F.lit(100.0) * F.col("_yc"), F.col("_nc").cast("double"))
    return agg.select(
        F.col("bin").cast("int").alias("decile"),
        "users",
        F.round(tr, 3).alias("treated_conversion_rate"),
        F.round(cr, 3).alias("control_conversion_rate"),
        F.round(tr - cr, 3).alias("realized_uplift"),
    )


def cumulative_qini(scored: DataFrame, group_cols=(), num_partitions: int | None = None) -> DataFrame:
    """``(rank, n_t, n_c, y_t, y_c, qini)``: the Qini curve at every prefix, one row per user."""
    p = ranked_prefix(scored, group_cols, num_partitions)
    return p.select(
        *group_cols,
        "rank",
        F.col("cum_nt").alias("n_t"),
        F.col("cum_nc").alias("n_c"),
        F.col("cum_yt").alias("y_t"),
        F.col("cum_yc").alias("y_c"),
        qini_value(F.col("cum_nt"), F.col("cum_nc"), F.col("cum_yt"), F.col("cum_yc")).alias("qini"),
    )


def _div_col(c: Column, d: int) -> Column:
    return F.call_function("div", c.cast("long"), F.lit(d).cast("long"))


#: Cutoff rules as SQL text of the group size ``{n}``.
QINI_CUT = "({p} * ({n} - 1)) div 100 + 1"
POLICY_CUT = "({p} * {n}) div 100"


def q_at_cutoffs(scored: DataFrame, cuts: dict[str, tuple], group_cols=(), num_partitions=None) -> DataFrame:
    """Q at named cutoffs, with each group's ``Q(N)``: ``(group..., kind, pct, k, q, q_total)``.

    ``cuts`` maps a kind to ``(pcts, rule)`` with ``rule`` a cutoff rule
    (``QINI_CUT`` or ``POLICY_CUT``). Rows of kind ``total`` (k = N) carry
    ``Q(N)`` and are dropped from the output after it is attached.
    """
    group_cols = list(group_cols)
    spec = [("total", 100, "{n}")]
    for kind, (pcts, rule) in cuts.items():
        spec += [(kind, int(pct), rule.replace("{p}", str(int(pct)))) for pct in pcts]
    sums = prefix_sums_at(_indicators(scored, group_cols), group_cols, rank_order(), _IND, spec, num_partitions)
    q = "IF(k <= 0, 0.0D, cum_yt - IF(cum_nc > 0, try_divide(CAST(cum_yc AS DOUBLE) * cum_nt, cum_nc), 0.0D))"
    part = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return run(
        sums,
        f"""
        SELECT * FROM (
          SELECT *, max(IF(kind = 'total', q, NULL)) OVER ({part}) AS q_total FROM (
            SELECT {''.join(g + ', ' for g in group_cols)}kind, pct, k, {q} AS q FROM {{t}}
          )
        ) WHERE kind <> 'total'
        """,
    )


def qini_table(scored: DataFrame, pcts=QINI_PCTS, group_cols=(), num_partitions=None) -> DataFrame:
    """``(top_pct, incremental_conversions, random_baseline, qini_over_random)``.

    ``incremental_conversions = Q(k)`` with ``k = (p * (N - 1)) div 100 + 1``;
    the random line is ``Q(N) * p / 100``. Values are not clamped: the curve
    may fall and go below the random line.
    """
    group_cols = list(group_cols)
    qs = q_at_cutoffs(scored, {"qini": (pcts, QINI_CUT)}, group_cols, num_partitions)
    return run(
        qs,
        f"SELECT {''.join(g + ', ' for g in group_cols)}CAST(pct AS INT) AS top_pct, q AS incremental_conversions, "
        "q_total * pct / 100.0D AS random_baseline, q - q_total * pct / 100.0D AS qini_over_random FROM {t}",
    )


def qini_and_policy_tables(scored: DataFrame, num_partitions=None) -> tuple[DataFrame, DataFrame]:
    """The Qini table and the policy table from one ordering of the holdout."""
    return _tables_at_cutoffs(
        q_at_cutoffs(scored, {"qini": (QINI_PCTS, QINI_CUT), "policy": (POLICY_PCTS, POLICY_CUT)}, (), num_partitions)
    )


def _tables_at_cutoffs(qs: DataFrame) -> tuple[DataFrame, DataFrame]:
    qini = run(
        qs,
        "SELECT CAST(pct AS INT) AS top_pct, q AS incremental_conversions, q_total * pct / 100.0D AS random_baseline, "
        "q - q_total * pct / 100.0D AS qini_over_random FROM {t} WHERE kind = 'qini'",
    )
    policy = run(
        qs,
        "SELECT format_string('Target top %d%%', pct) AS policy, q AS incremental_conversions FROM {t} "
        "WHERE kind = 'policy' UNION ALL SELECT 'Treat-none (0%)' AS policy, 0.0D AS incremental_conversions",
    )
    return qini, policy


def rank_and_bin(scored: DataFrame, n_bins: int = 5) -> DataFrame:
    """``scored`` with each user's ``rank`` and ``bin`` by predicted uplift."""
    ordered = order_rows(scored, rank_order())
    return ordered.with_rank("rank").withColumn("bin", bin_of_rank(F.col("rank"), ordered.total_rows(), n_bins))


def tables_of_ranking(ranked: DataFrame) -> dict[str, DataFrame]:
    """``uplift_by_bin``, ``qini_table`` and ``policy_table`` from rows that have their ``rank`` and ``bin`` already.

    Each row only needs the number of cutoffs below its rank, so nothing is ordered again.
    """
    n = ranked.count()
    cuts = [("qini", p, (p * (n - 1)) // 100 + 1) for p in QINI_PCTS] + [("policy", p, p * n // 100) for p in POLICY_PCTS]
    ends = sorted({k for *_, k in cuts} | {n})
    wanted = ", ".join(f"('{kind}', {p}, {k}L, {ends.index(k)})" for kind, p, k in cuts)
    qs = run(
        _indicators(ranked, ["rank"]),
        f"""
        WITH parts AS (
          SELECT size(filter(array({', '.join(f'{k}L' for k in ends)}), k -> k < rank)) AS i, {', '.join(f'sum({c}) AS {c}' for c in _IND)}
          FROM {{t}} GROUP BY i
        ), wanted AS (SELECT * FROM VALUES {wanted}, ('total', 100, {n}L, {len(ends) - 1}) AS w(kind, pct, k, j)),
        sums AS (SELECT kind, pct, k, {', '.join(f'sum({c}) AS {c}' for c in _IND)} FROM wanted LEFT JOIN parts ON i <= j AND k > 0 GROUP BY kind, pct, k),
        q AS (SELECT kind, pct, k, coalesce(yt - coalesce(try_divide(CAST(yc AS DOUBLE) * nt, nc), 0D), 0D) AS q FROM sums)
        SELECT *, (SELECT max(q) FROM q WHERE kind = 'total') AS q_total FROM q WHERE kind <> 'total'
        """,
    ).checkpoint()
    qini, policy = _tables_at_cutoffs(qs)
    return {"uplift_by_bin": _rates_by_bin(ranked), "qini_table": qini, "policy_table": policy}


def qini_curve(qini: DataFrame, group_cols=()) -> DataFrame:
    """``(series, top_pct, value)``: model and random series, each starting at the origin."""
    group_cols = list(group_cols)
    model = qini.select(*group_cols, F.lit("model").alias("series"), "top_pct", F.col("incremental_conversions").alias("value"))
    rnd = qini.select(*group_cols, F.lit("random").alias("series"), "top_pct", F.col("random_baseline").alias("value"))
    origin = qini.select(*group_cols).distinct() if group_cols else qini.limit(1).select()
    origins = origin.select(*group_cols, F.explode(F.array(F.lit("model"), F.lit("random"))).alias("series"),
                            F.lit(0).cast("int").alias("top_pct"), F.lit(0.0).alias("value"))
    return origins.unionByName(model).unionByName(rnd)


def qini_coefficient(qini: DataFrame, group_cols=()) -> DataFrame:
    """``(area, normalized)``: trapezoid area between the Qini curve and the random line.

    Points are ``(0, 0)`` and ``(p / 100, Q(k_p))``; the area under the
    random line, ``Q(N) / 2``, is subtracted, and ``normalized = area / Q(N)``
    (null when ``Q(N)`` is 0). The window only sees the ten points of each
    group.
    """
    group_cols = list(group_cols)
    w = Window.partitionBy(*group_cols).orderBy("top_pct")
    pts = qini.select(
        *group_cols,
        (F.col("top_pct") / F.lit(100.0)).alias("x"),
        F.col("incremental_conversions").alias("y"),
        (F.col("incremental_conversions") - F.col("qini_over_random")).alias("rnd"),
        F.col("top_pct"),
    )
    pts = pts.withColumn("px", F.coalesce(F.lag("x").over(w), F.lit(0.0))).withColumn(
        "py", F.coalesce(F.lag("y").over(w), F.lit(0.0))
    )
    agg = pts.groupBy(*group_cols).agg(
        F.sum((F.col("x") - F.col("px")) * (F.col("y") + F.col("py")) / F.lit(2.0)).alias("_under"),
        F.max_by("y", "top_pct").alias("_qn"),
    )
    area = F.col("_under") - F.col("_qn") / F.lit(2.0)
    return agg.select(*group_cols, area.alias("area"), F.try_divide(area, F.when(F.col("_qn") != 0, F.col("_qn"))).alias("normalized"))


def top_k_audience(scored: DataFrame, pct: int = 10, num_partitions: int | None = None) -> DataFrame:
    """``(unit_id, rank, score)``: the top ``(p * N) div 100`` users; none when that is 0."""
    ordered = order_rows(scored.select("unit_id", "score"), rank_order(), num_partitions=num_partitions)
    n = ordered.total_rows()
    k = (pct * n) // 100
    return ordered.with_rank("rank").where(F.col("rank") <= F.lit(k)).select("unit_id", "rank", "score")


def policy_table(scored: DataFrame, pcts=POLICY_PCTS, group_cols=(), num_partitions=None) -> DataFrame:
    """``(policy, incremental_conversions)``: 'Target top p%' policies plus 'Treat-none (0%)'.

    Uses the policy cutoff ``(p * N) div 100``, which differs from the Qini
    table's on purpose. No verdict on which policy is best.
    """
    group_cols = list(group_cols)
    qs = q_at_cutoffs(scored, {"policy": (pcts, POLICY_CUT)}, group_cols, num_partitions)
    g = "".join(x + ", " for x in group_cols)
    return run(
        qs,
        f"SELECT {g}format_string('Target top %d%%', pct) AS policy, q AS incremental_conversions FROM {{t}} "
        f"UNION ALL SELECT DISTINCT {g}'Treat-none (0%)' AS policy, 0.0D AS incremental_conversions FROM {{t}}",
    )


def capture_share(scored: DataFrame, pcts=POLICY_PCTS, group_cols=(), num_partitions=None) -> DataFrame:
    """``(top_pct, share)``: ``Q((p * N) div 100) / Q(N)``; null when ``Q(N)`` is 0."""
    group_cols = list(group_cols)
    qs = q_at_cutoffs(scored, {"policy": (pcts, POLICY_CUT)}, group_cols, num_partitions)
    return run(
        qs,
        f"SELECT {''.join(g + ', ' for g in group_cols)}CAST(pct AS INT) AS top_pct, "
        "IF(q_total <> 0, try_divide(q, q_total), NULL) AS share FROM {t}",
    )


def _arm_score(scored: DataFrame) -> Column:
    """Each arm's own model: treated rows by ``p_treated``, control rows by ``p_control``."""
    return F.when(F.col("treatment") == 1, F.col("p_treated")).otherwise(F.col("p_control"))


def _score_counts(scored: DataFrame, group_cols) -> DataFrame:
    """Positives and negatives at each distinct score of each arm (partial aggregation)."""
    return scored.groupBy(*group_cols, F.col("treatment").cast("int").alias("treatment"), _arm_score(scored).alias("s")).agg(
        F.count_if(F.col("conversion") == 1).alias("pos"),
        F.count_if(F.col("conversion") != 1).alias("neg"),
    )


def auc_band(auc: Column) -> Column:
    """Reading of an AUC value: 'random' below 0.6, 'weak/moderate' below 0.7, else 'strong'."""
    return F.when(auc < 0.6, F.lit("random")).when(auc < 0.7, F.lit("weak/moderate")).when(auc.isNotNull(), F.lit("strong"))


def auc_by_arm(scored: DataFrame, group_cols=(), num_partitions=None) -> DataFrame:
    """``(treatment, auc, band)``: exact ROC AUC of each arm's model on its own arm's rows.

    ``AUC = sum_s pos_s * (negatives below s + neg_s / 2) / (P * N)``, with
    ties counting one half; null when the arm lacks a class. Only distinct
    scores are ordered, with the same range-partitioned running sums as the
    ranking, so no task ever holds a whole arm.
    """
    group_cols = list(group_cols)
    d = _score_counts(scored, group_cols)
    keys = [*group_cols, "treatment"]
    r = grouped_running(d, keys, [F.col("s").asc()], ("pos", "neg"), num_partitions=num_partitions)
    contrib = F.col("pos").cast("double") * ((F.col("cum_neg") - F.col("neg")).cast("double") + F.col("neg") / F.lit(2.0))
    a = r.groupBy(*keys).agg(F.sum(contrib).alias("_c"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_c") / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    return a.select(*keys, auc.alias("auc"), auc_band(auc).alias("band"))


def roc_curve(scored: DataFrame, group_cols=(), num_partitions=None) -> DataFrame:
    """``(treatment, threshold, fpr, tpr)``: one ROC point per distinct score of each arm.

    ``fpr`` is the share of the arm's negatives scoring at least the
    threshold, ``tpr`` likewise for positives; null when the arm lacks that
    class.
    """
    group_cols = list(group_cols)
    d = _score_counts(scored, group_cols)
    keys = [*group_cols, "treatment"]
    r = grouped_running(d, keys, [F.col("s").desc()], ("pos", "neg"), num_partitions=num_partitions)
    w = Window.partitionBy(*keys)
    totals = d.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    r = r.join(totals, keys)
    return r.select(
        *keys,
        F.col("s").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.when(F.col("_N") > 0, F.col("_N")).cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.when(F.col("_P") > 0, F.col("_P")).cast("double")).alias("tpr"),
    )


# Reference SQL (DuckDB) over the default model version's holdout.

_RANKED_CTE = HOLDOUT_SQL_CTE + """
, r AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, unit_id ASC) AS rank, count(*) OVER () AS n
  FROM h
), c AS (
  SELECT *,
    sum(CASE WHEN treatment = 1 THEN 1 ELSE 0 END) OVER w AS n_t,
    sum(CASE WHEN treatment = 0 THEN 1 ELSE 0 END) OVER w AS n_c,
    sum(CASE WHEN treatment = 1 AND conversion = 1 THEN 1 ELSE 0 END) OVER w AS y_t,
    sum(CASE WHEN treatment = 0 AND conversion = 1 THEN 1 ELSE 0 END) OVER w AS y_c
  FROM r WINDOW w AS (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), q AS (
  SELECT *, y_t - CASE WHEN n_c > 0 THEN y_c * n_t / CAST(n_c AS DOUBLE) ELSE 0 END AS qini FROM c
)
"""

RANK_BY_UPLIFT_SQL = _RANKED_CTE + "SELECT unit_id, score, rank FROM r"

UPLIFT_BINS_SQL = _RANKED_CTE + """
SELECT unit_id, rank,
       CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rank - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS bin
FROM r
"""

UPLIFT_BY_BIN_SQL = _RANKED_CTE + """
, b AS (
  SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rank - 1) * 5 + n - 2) // (n - 1)) END AS bin FROM r
), g AS (
  SELECT bin, count(*) AS users,
    100.0 * count(*) FILTER (WHERE treatment = 1 AND conversion = 1)
      / CAST(nullif(count(*) FILTER (WHERE treatment = 1), 0) AS DOUBLE) AS tr,
    100.0 * count(*) FILTER (WHERE treatment = 0 AND conversion = 1)
      / CAST(nullif(count(*) FILTER (WHERE treatment = 0), 0) AS DOUBLE) AS cr
  FROM b GROUP BY bin
)
SELECT CAST(bin AS INTEGER) AS decile, users, round(tr, 3) AS treated_conversion_rate,
       round(cr, 3) AS control_conversion_rate, round(tr - cr, 3) AS realized_uplift
FROM g
"""

CUMULATIVE_QINI_SQL = _RANKED_CTE + """
SELECT rank, CAST(n_t AS BIGINT) AS n_t, CAST(n_c AS BIGINT) AS n_c,
       CAST(y_t AS BIGINT) AS y_t, CAST(y_c AS BIGINT) AS y_c, qini FROM q
"""

_QINI_POINTS_CTE = _RANKED_CTE + """
, p AS (SELECT unnest(range(10, 101, 10)) AS pct),
tot AS (SELECT max(n) AS n FROM r),
qn AS (SELECT qini AS q_total FROM q WHERE rank = (SELECT n FROM tot)),
pts AS (
  SELECT pct, q.qini AS inc FROM p, tot JOIN q ON q.rank = (pct * (tot.n - 1)) // 100 + 1
)
"""

QINI_TABLE_SQL = _QINI_POINTS_CTE + """
SELECT CAST(pct AS INTEGER) AS top_pct, inc AS incremental_conversions,
       q_total * pct / 100.0 AS random_baseline, inc - q_total * pct / 100.0 AS qini_over_random
FROM pts, qn
"""

QINI_CURVE_SQL = _QINI_POINTS_CTE + """
SELECT 'model' AS series, 0 AS top_pct, 0.0 AS value
UNION ALL SELECT 'random', 0, 0.0
UNION ALL SELECT 'model', CAST(pct AS INTEGER), inc FROM pts
UNION ALL SELECT 'random', CAST(pct AS INTEGER), q_total * pct / 100.0 FROM pts, qn
"""

QINI_COEFFICIENT_SQL = _QINI_POINTS_CTE + """
, seg AS (
  SELECT pct / 100.0 AS x, inc AS y,
         coalesce(lag(pct) OVER (ORDER BY pct), 0) / 100.0 AS px,
         coalesce(lag(inc) OVER (ORDER BY pct), 0) AS py
  FROM pts
), a AS (SELECT sum((x - px) * (y + py) / 2) - (SELECT q_total FROM qn) / 2 AS area FROM seg)
SELECT area, CASE WHEN (SELECT q_total FROM qn) <> 0 THEN area / (SELECT q_total FROM qn) END AS normalized FROM a
"""

TOP_K_AUDIENCE_SQL = _RANKED_CTE + "SELECT unit_id, rank, score FROM r WHERE rank <= (10 * n) // 100"

_POLICY_CTE = _RANKED_CTE + """
, p AS (SELECT unnest([5, 10, 20, 30, 50, 100]) AS pct),
tot AS (SELECT count(*) AS n FROM h),
pol AS (
  SELECT pct, coalesce(q.qini, 0.0) AS inc FROM p CROSS JOIN tot
  LEFT JOIN q ON q.rank = (pct * tot.n) // 100
),
qn AS (SELECT qini AS q_total FROM q WHERE rank = (SELECT n FROM tot))
"""

POLICY_TABLE_SQL = _POLICY_CTE + """
SELECT 'Target top ' || pct || '%' AS policy, inc AS incremental_conversions FROM pol
UNION ALL SELECT 'Treat-none (0%)', 0.0
"""

CAPTURE_SHARE_SQL = _POLICY_CTE + """
SELECT CAST(pct AS INTEGER) AS top_pct, CASE WHEN q_total <> 0 THEN inc / q_total END AS share FROM pol, qn
"""

_ARM_SCORE_CTE = HOLDOUT_SQL_CTE + """
, d AS (
  SELECT treatment, CASE WHEN treatment = 1 THEN p_treated ELSE p_control END AS s,
         count(*) FILTER (WHERE conversion = 1) AS pos, count(*) FILTER (WHERE conversion <> 1) AS neg
  FROM h GROUP BY ALL
)
"""

AUC_BY_ARM_SQL = _ARM_SCORE_CTE + """
, e AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY treatment ORDER BY s
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d
), a AS (
  SELECT treatment, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM e GROUP BY treatment
)
SELECT CAST(treatment AS INTEGER) AS treatment, auc,
       CASE WHEN auc < 0.6 THEN 'random' WHEN auc < 0.7 THEN 'weak/moderate'
            WHEN auc IS NOT NULL THEN 'strong' END AS band
FROM a
"""

ROC_CURVE_SQL = _ARM_SCORE_CTE + """
, e AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY treatment) AS tp, sum(neg) OVER (PARTITION BY treatment) AS tn
  FROM d WINDOW w AS (PARTITION BY treatment ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(treatment AS INTEGER) AS treatment, s AS threshold,
       CASE WHEN tn > 0 THEN cn / CAST(tn AS DOUBLE) END AS fpr,
       CASE WHEN tp > 0 THEN cp / CAST(tp AS DOUBLE) END AS tpr
FROM e
"""


def model_version_summary(scored: DataFrame, group_cols=("model_tag",), num_partitions=None) -> DataFrame:
    """``(model_tag, users, auc_treated, auc_control, q_total, q_top10, qini_coefficient)``.

    All versions are evaluated together: one ordering by ``(model_tag,
    score desc, unit_id)`` serves every version's cutoffs.
    """
    group_cols = list(group_cols)
    qs = q_at_cutoffs(scored, {"qini": (QINI_PCTS, QINI_CUT), "top": ((10,), POLICY_CUT)}, group_cols, num_partitions)
    t = qs
    qini = t.where(F.col("kind") == "qini").select(
        *group_cols,
        F.col("pct").cast("int").alias("top_pct"),
        F.col("q").alias("incremental_conversions"),
        (F.col("q") - F.col("q_total") * F.col("pct") / F.lit(100.0)).alias("qini_over_random"),
    )
    coef = qini_coefficient(qini, group_cols).select(*group_cols, F.col("normalized").alias("qini_coefficient"))
    heads = t.groupBy(*group_cols).agg(
        F.max("q_total").alias("q_total"),
        F.max(F.when(F.col("kind") == "top", F.col("q"))).alias("q_top10"),
    )
    sizes = scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("users"))
    auc = auc_by_arm(scored, group_cols, num_partitions).groupBy(*group_cols).agg(
        F.max(F.when(F.col("treatment") == 1, F.col("auc"))).alias("auc_treated"),
        F.max(F.when(F.col("treatment") == 0, F.col("auc"))).alias("auc_control"),
    )
    out = sizes.join(auc, group_cols, "left").join(heads, group_cols, "left").join(coef, group_cols, "left")
    return out.select(*group_cols, "users", "auc_treated", "auc_control", "q_total", "q_top10", "qini_coefficient")


def segment_outcomes(scored: DataFrame) -> DataFrame:
    """``(segment, users, treated_users, control_users, treated_conversion_rate, control_conversion_rate, realized_uplift)``.

    Observed outcomes of each targeting segment on a holdout: the segment
    comes from the stored probabilities, the rates (percent) and their
    difference (percentage points) from what users actually did. Persuadable
    users should show the largest realized uplift if the rules target well.
    One aggregation, no ordering.
    """
    from upliftkit.functions import decisions

    return run(
        scored,
        f"""
        SELECT segment, count(1) AS users, count_if(treatment = 1) AS treated_users,
               count_if(treatment = 0) AS control_users,
               try_divide(100.0D * count_if(treatment = 1 AND conversion = 1), count_if(treatment = 1)) AS treated_conversion_rate,
               try_divide(100.0D * count_if(treatment = 0 AND conversion = 1), count_if(treatment = 0)) AS control_conversion_rate,
               try_divide(100.0D * count_if(treatment = 1 AND conversion = 1), count_if(treatment = 1))
                 - try_divide(100.0D * count_if(treatment = 0 AND conversion = 1), count_if(treatment = 0)) AS realized_uplift
        FROM (SELECT *, {decisions.segment_sql()} AS segment FROM {{t}})
        GROUP BY segment
        """,
    )


SEGMENT_OUTCOMES_SQL = HOLDOUT_SQL_CTE + """

, seg AS (
  SELECT *, CASE WHEN p_treated - p_control > 0.001 THEN 'Persuadable'
                 WHEN p_treated - p_control < -0.001 AND (p_treated > 0.2 OR p_control > 0.2) THEN 'Sleeping Dog / Do Not Target'
                 WHEN p_treated < 0.2 AND p_control < 0.2 THEN 'Lost Cause'
                 ELSE 'Neutral / Low Impact' END AS segment
  FROM h
), g AS (
  SELECT segment, count(*) AS users, count(*) FILTER (WHERE treatment = 1) AS treated_users,
         count(*) FILTER (WHERE treatment = 0) AS control_users,
         100.0 * count(*) FILTER (WHERE treatment = 1 AND conversion = 1)
           / CAST(nullif(count(*) FILTER (WHERE treatment = 1), 0) AS DOUBLE) AS tr,
         100.0 * count(*) FILTER (WHERE treatment = 0 AND conversion = 1)
           / CAST(nullif(count(*) FILTER (WHERE treatment = 0), 0) AS DOUBLE) AS cr
  FROM seg GROUP BY segment
)
SELECT segment, users, treated_users, control_users, tr AS treated_conversion_rate,
       cr AS control_conversion_rate, tr - cr AS realized_uplift
FROM g
"""
