"""Equal-width feature bins with their conversion rates, and the best Gini split per feature.

This is the histogram view a boosted-tree learner works from, made explicit:
continuous features grouped into ranges, and for each feature the range
boundary that best separates converters from non-converters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upliftkit.functions.sql import finite, lit, q, run
from upliftkit.schema import DEFAULT_ROLES, Roles


def feature_ranges(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> dict[str, tuple[float, float]]:
    """Minimum and maximum finite value of each feature (one aggregation, two numbers per feature)."""
    aggs = []
    for i, f in enumerate(roles.features):
        v = f"IF({finite(q(f))}, {q(f)}, NULL)"
        aggs += [f"min({v}) AS lo{i}", f"max({v}) AS hi{i}"]
    r = run(df, f"SELECT {', '.join(aggs)} FROM {{t}}").collect()[0]
    return {f: (r[f"lo{i}"], r[f"hi{i}"]) for i, f in enumerate(roles.features)}


def bin_counts(df: DataFrame, n_bins: int = 10, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(feature, bin, lo, hi, users, positives)`` for every non-empty equal-width bin.

    A value ``x`` falls in ``floor((x - lo) * B / (hi - lo)) + 1``, capped at
    ``B``; all values are in bin 1 when ``hi = lo``. Each row is expanded to one
    ``(feature, bin)`` pair per finite feature inside the map task and
    aggregated there first, so only per-task bin counts are shuffled.
    """
    ranges = {f: r for f, r in feature_ranges(df, roles).items() if r[0] is not None}
    if not ranges:
        return df.sparkSession.createDataFrame([], "feature string, bin int, lo double, hi double, users bigint, positives bigint")
    pairs, bounds = [], []
    for f, (lo, hi) in ranges.items():
        x = q(f)
        b = "1" if hi == lo else f"least(CAST(floor(({x} - ({lo!r}D)) * {float(n_bins)!r}D / ({hi - lo!r}D)) AS INT) + 1, {n_bins})"
        pairs.append(f"IF({finite(x)}, struct({lit(f)} AS feature, CAST({b} AS INT) AS bin), NULL)")
        bounds.append(f"({lit(f)}, {lo!r}D, {(hi - lo) / n_bins!r}D)")
    return run(
        df,
        f"""
        WITH pairs AS (
          SELECT explode(filter(array({', '.join(pairs)}), p -> p IS NOT NULL)) AS p, {q(roles.label)} AS y FROM {{t}}
        ), counts AS (
          SELECT p.feature AS feature, p.bin AS bin, count(1) AS users, count_if(y = 1) AS positives
          FROM pairs GROUP BY p.feature, p.bin
        ), ranges AS (SELECT * FROM VALUES {', '.join(bounds)} AS r(feature, flo, w))
        SELECT c.feature, c.bin, r.flo + (c.bin - 1) * r.w AS lo, r.flo + c.bin * r.w AS hi, c.users, c.positives
        FROM counts c JOIN ranges r ON c.feature = r.feature
        """,
    )


def feature_bins(df: DataFrame, n_bins: int = 10, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(feature, bin, lo, hi, users, rate)``: user count and conversion rate (a fraction) per bin."""
    b = bin_counts(df, n_bins, roles)
    return run(b, "SELECT feature, bin, lo, hi, users, positives / users AS rate FROM {t}")


def _gini(p):
    return F.lit(2.0) * p * (F.lit(1.0) - p)


def best_split(bins: DataFrame) -> DataFrame:
    """``(feature, threshold, left_rate, right_rate, gain)``: the boundary with the largest Gini decrease.

    ``bins`` is the output of ``bin_counts``. Left of boundary ``b`` are bins
    ``1..b``. A boundary inside a run of empty bins splits like the last
    non-empty bin before it and loses the tie to it, so only non-empty bins
    are candidates. The windows run over the aggregated bin table only.
    """
    feat = Window.partitionBy("feature")
    upto = feat.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = bins.select(
        "feature",
        "bin",
        "hi",
        F.sum("users").over(upto).alias("nl"),
        F.sum("positives").over(upto).alias("pl"),
        F.sum("users").over(feat).alias("n"),
        F.sum("positives").over(feat).alias("p"),
    )
    s = s.where(F.col("nl") < F.col("n"))
    nr, pr = F.col("n") - F.col("nl"), F.col("p") - F.col("pl")
    left, right, total = F.col("pl") / F.col("nl"), pr / nr, F.col("p") / F.col("n")
    gain = _gini(total) - F.col("nl") / F.col("n") * _gini(left) - nr / F.col("n") * _gini(right)
    cand = s.select("feature", "bin", F.col("hi").alias("threshold"), left.alias("left_rate"), right.alias("right_rate"), gain.alias("gain"))
    best = Window.partitionBy("feature").orderBy(F.col("gain").desc(), F.col("bin").asc())
    return cand.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r", "bin")


# Reference SQL (DuckDB).

_FEATURE_CSV = ", ".join(f"f{i}" for i in range(12))

_BINS_CTE = f"""
WITH u AS (
  SELECT feature, x, conversion FROM (
    UNPIVOT (SELECT {_FEATURE_CSV}, conversion FROM ad_trial) ON {_FEATURE_CSV} INTO NAME feature VALUE x
  ) WHERE x IS NOT NULL AND isfinite(x)
), r AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM u GROUP BY feature),
b AS (
  SELECT u.feature, CASE WHEN r.hi = r.lo THEN 1
                         ELSE least(CAST(floor((x - r.lo) * 10.0 / (r.hi - r.lo)) AS INTEGER) + 1, 10) END AS bin,
         conversion, r.lo AS flo, (r.hi - r.lo) / 10.0 AS w
  FROM u JOIN r USING (feature)
), g AS (
  SELECT feature, bin, any_value(flo) AS flo, any_value(w) AS w, count(*) AS users,
         count(*) FILTER (WHERE conversion = 1) AS positives
  FROM b GROUP BY feature, bin
)
"""

FEATURE_BINS_SQL = _BINS_CTE + """
SELECT feature, CAST(bin AS INTEGER) AS bin, flo + (bin - 1) * w AS lo, flo + bin * w AS hi,
       users, positives / CAST(users AS DOUBLE) AS rate
FROM g
"""

BEST_SPLIT_SQL = _BINS_CTE + """
, s AS (
  SELECT feature, bin, flo + bin * w AS threshold,
         sum(users) OVER (PARTITION BY feature ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nl,
         sum(positives) OVER (PARTITION BY feature ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pl,
         sum(users) OVER (PARTITION BY feature) AS n, sum(positives) OVER (PARTITION BY feature) AS p
  FROM g
), c AS (
  SELECT feature, bin, threshold, pl / nl AS left_rate, (p - pl) / (n - nl) AS right_rate,
         2 * (p / n) * (1 - p / n) - nl / n * 2 * (pl / nl) * (1 - pl / nl)
           - (n - nl) / n * 2 * ((p - pl) / (n - nl)) * (1 - (p - pl) / (n - nl)) AS gain
  FROM s WHERE nl < n
)
SELECT feature, threshold, left_rate, right_rate, gain FROM c
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, bin ASC) = 1
"""
