"""Using stored model scores in a campaign: real probabilities, the paying threshold, budgets, test groups, and comparing models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upliftkit.functions.sql import lit, q, run
from upliftkit.operators.evaluation import rank_order
from upliftkit.operators.holdout import DEFAULT_MODEL_TAG, HOLDOUT_SQL_CTE, distinct_scores
from upliftkit.operators.ordering import grouped_running
from upliftkit.schema import DEFAULT_ROLES, Roles

#: Parts of the holdout that are left out in turn to estimate the error of a gain.
ERROR_GROUPS = 20

_USABLE = "p_treated IS NOT NULL AND p_control IS NOT NULL AND NOT isnan(p_treated) AND NOT isnan(p_control)"


def calibrated_uplift(trial: DataFrame, arm_scores: DataFrame) -> DataFrame:
    """``(unit_id, model_tag, p_treated, p_control, uplift_score)`` on the scale of real conversion rates.

    The models learned as if half of each arm's users converted, so a stored
    0.5 stands for the arm's own rate. All three values are null when a stored
    probability is null or NaN; one is null when its arm rules the score out.
    """
    counts = trial.groupBy().agg(
        *[F.expr(f"count_if(treatment = {a} AND conversion = {y})").alias(f"n{a}{y}") for a in (0, 1) for y in (0, 1)]
    ).first()

    def real(p: str, arm: int) -> str:
        converted, not_converted = (f"CAST({counts[f'n{arm}{y}']} AS DOUBLE)" for y in (1, 0))
        return f"IF({_USABLE}, try_divide({p} * {converted}, {p} * {converted} + (1 - {p}) * {not_converted}), NULL)"

    return run(
        distinct_scores(arm_scores),
        f"""
        SELECT *, p_treated - p_control AS uplift_score FROM (
          SELECT unit_id, model_tag, {real('p_treated', 1)} AS p_treated, {real('p_control', 0)} AS p_control FROM {{t}})
        """,
    )


def compare_model_decisions(
    trial: DataFrame, arm_scores: DataFrame, current: str = DEFAULT_MODEL_TAG, candidate: str = "tl-2026-03-shadow"
) -> DataFrame:
    """Observed conversion rates of the users on whom two model versions agree or differ.

    One row per combination of decisions: ``(current_shows, candidate_shows,
    users, treated_rate, control_rate, realized_uplift)``, rates in percent.
    Only users whom both versions scored count.
    """

    def shows(tag: str) -> str:
        return f"max(IF(model_tag = {lit(tag)}, p_treated - p_control > 0, NULL))"

    def rate(arm: int) -> str:
        return f"100.0D * try_divide(count_if(treatment = {arm} AND conversion = 1), count_if(treatment = {arm}))"

    return run(
        arm_scores,
        f"""
        WITH decided AS (
          SELECT unit_id, {shows(current)} AS current_shows, {shows(candidate)} AS candidate_shows FROM {{t}}
          WHERE model_tag IN ({lit(current)}, {lit(candidate)}) AND {_USABLE} GROUP BY unit_id
        ), rates AS (
          SELECT current_shows, candidate_shows, count(1) AS users, {rate(1)} AS treated_rate, {rate(0)} AS control_rate
          FROM decided JOIN {{trial}} USING (unit_id)
          WHERE current_shows IS NOT NULL AND candidate_shows IS NOT NULL GROUP BY current_shows, candidate_shows
        ) SELECT *, treated_rate - control_rate AS realized_uplift FROM rates
        """,
        trial=trial,
    )


def choose_targeting_threshold(scored: DataFrame, cost: float = 0.001) -> DataFrame:
    """The score from which showing the ad pays most: ``(threshold, users, incremental_conversions, net_conversions)``.

    ``cost`` is the price of one shown ad in conversions. Users with equal
    scores are treated alike, so only distinct scores are ordered. When no
    threshold pays, it is null and the rest 0.
    """
    counts = run(
        scored,
        f"""
        SELECT score, count_if(treatment = 1) AS nt, count_if(treatment = 0) AS nc,
               count_if(treatment = 1 AND conversion = 1) AS yt, count_if(treatment = 0 AND conversion = 1) AS yc
        FROM {{t}} WHERE {_USABLE} GROUP BY score
        """,
    )
    return run(
        grouped_running(counts, [], [F.col("score").desc()], ("nt", "nc", "yt", "yc")),
        f"""
        WITH policies AS (
          SELECT score, cum_nt, cum_nt + cum_nc AS users,
                 cum_yt - IF(cum_nc > 0, try_divide(CAST(cum_yc AS DOUBLE) * cum_nt, cum_nc), 0.0D) AS gained FROM {{t}}
        ), best AS (
          SELECT max(named_struct('net', gained - {float(cost)!r}D * cum_nt, 'score', score, 'users', users, 'gained', gained)) AS b
          FROM policies
        )
        SELECT IF(b.net > 0, b.score, NULL) AS threshold, IF(b.net > 0, b.users, 0L) AS users,
               IF(b.net > 0, b.gained, 0.0D) AS incremental_conversions, IF(b.net > 0, b.net, 0.0D) AS net_conversions
        FROM best
        """,
    )


def budget_policy(scored: DataFrame, prices: DataFrame, budget: int | None = None) -> DataFrame:
    """The users to show the ad to within a budget: ``(unit_id, score, price, spent)``.

    ``prices(unit_id, price)`` holds what showing the ad to a user costs, in
    whole cents above 0; without a ``budget`` a tenth of all users' prices may
    be spent. Users whom the ad is predicted to help are taken in order of
    score by price, ties by id, for as long as the budget lasts. ``spent``
    adds the prices up. Users without a price are left out.
    """
    users = run(
        scored, f"SELECT unit_id, score, CAST(price AS BIGINT) AS price FROM {{t}} JOIN {{prices}} USING (unit_id) WHERE {_USABLE} AND price > 0", prices=prices
    )
    if budget is None:
        budget = (users.agg(F.sum("price")).first()[0] or 0) // 10
    ranked = grouped_running(users.where("score > 0"), [], [(F.col("score") / F.col("price")).desc(), F.col("unit_id").asc()], ("price",))
    return ranked.where(F.col("cum_price") <= F.lit(int(budget))).select("unit_id", "score", "price", F.col("cum_price").alias("spent"))


def audience_gain(trial: DataFrame, audience: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(users, incremental_conversions)``: what showing the ad to the ``audience(unit_id)`` gained in the experiment.

    The conversions of its treated users, less those that as many control users had.
    """
    t, y = q(roles.treatment), q(roles.label)
    return run(
        trial,
        f"""
        WITH c AS (
          SELECT count(1) AS users, count_if({t} = 1) AS nt, count_if({t} = 0) AS nc, count_if({t} = 1 AND {y} = 1) AS yt, count_if({t} = 0 AND {y} = 1) AS yc
          FROM {{t}} t JOIN {{audience}} a ON t.{q(roles.unit_id)} = a.unit_id)
        SELECT users, yt - coalesce(try_divide(CAST(yc AS DOUBLE) * nt, nc), 0D) AS incremental_conversions FROM c
        """,
        audience=audience.select("unit_id"),
    )


def policy_test_groups(arm_scores: DataFrame, model_tag: str = DEFAULT_MODEL_TAG, test: str = "policy-1") -> DataFrame:
    """``(unit_id, test_group, show_ad)``: an online test of uplift targeting against showing everyone the ad.

    A user's group depends on the id and the name of the ``test`` alone, so it
    stays the same on reruns, for new models and whoever else takes part, and
    is independent of the groups of other tests.
    """
    candidates = distinct_scores(arm_scores.where(F.col("model_tag") == model_tag)).where(_USABLE)
    # Bits of a cryptographic digest are independent between tests, too.
    digest = f"sha2(concat({lit(test)}, ':', CAST(unit_id AS STRING)), 256)"
    return run(
        candidates,
        f"""
        SELECT unit_id, test_group, test_group = 'treat all' OR p_treated - p_control > 0 AS show_ad
        FROM (SELECT *, IF(substr({digest}, 1, 1) < '8', 'policy', 'treat all') AS test_group FROM {{t}})
        """,
    )


def qini_uncertainty(scored: DataFrame) -> DataFrame:
    """Gain over random targeting per user, with its error range, for each ``model_tag``.

    The gain is the area between the Qini curve and the random line, divided
    by the number of users. Its standard error comes from leaving out each of
    ``ERROR_GROUPS`` groups of users in turn (a jackknife). The holdout is
    ordered once: a user's rank without a group is the full rank less the
    group's users up to there. The sizes, one row for each model
    version, go to every task: the few versions cannot spread the users' rows.
    """
    groups = range(ERROR_GROUPS)
    members = ", ".join(f"IF(pmod(unit_id, {ERROR_GROUPS}) = {g}, 1, 0) AS g{g}" for g in groups)
    rows = run(scored, f"SELECT model_tag, unit_id, score, treatment, conversion, {members} FROM {{t}} WHERE {_USABLE}")
    ranked = grouped_running(rows, ["model_tag"], rank_order(), tuple(f"g{g}" for g in groups))
    sizes = run(rows, f"SELECT model_tag, count(1) AS n, array({', '.join(f'sum(g{g})' for g in groups)}, 0L) AS out FROM {{t}} GROUP BY model_tag")
    return run(
        ranked,
        f"""
        WITH placed AS (
          SELECT model_tag, treatment, conversion, pmod(unit_id, {ERROR_GROUPS}) AS own,
                 posexplode(transform(array({', '.join(f'cum_g{g}' for g in groups)}, 0L), x -> rank - x)) AS (left_out, place)
          FROM {{t}}
        ), tenths AS (
          SELECT /*+ BROADCAST(s) */ p.model_tag, left_out, n - out[left_out] AS n, out[left_out] > 0 AS has_rows,
                 greatest(1, (10 * (place - 1) + n - out[left_out] - 2) div greatest(1, n - out[left_out] - 1)) AS tenth,
                 treatment, conversion
          FROM placed p JOIN {{sizes}} s ON p.model_tag = s.model_tag WHERE own <> left_out
        ), sums AS (
          SELECT model_tag, left_out, n, has_rows, tenth, count_if(treatment = 1) AS nt, count_if(treatment = 0) AS nc,
                 count_if(treatment = 1 AND conversion = 1) AS yt, count_if(treatment = 0 AND conversion = 1) AS yc
          FROM tenths GROUP BY model_tag, left_out, n, has_rows, tenth
        ), points AS (
          SELECT model_tag, left_out, n, has_rows, upto,
                 sum(yt) - coalesce(try_divide(CAST(sum(yc) AS DOUBLE) * sum(nt), sum(nc)), 0.0D) AS q
          FROM (SELECT *, explode(sequence(CAST(tenth AS INT), 10)) AS upto FROM sums)
          GROUP BY model_tag, left_out, n, has_rows, upto
        ), areas AS (
          SELECT model_tag, left_out, n, has_rows, (sum(q) / 10 - max_by(q, upto) * 0.55D) / n AS a
          FROM points GROUP BY model_tag, left_out, n, has_rows
        ), gains AS (
          SELECT model_tag, max(IF(left_out = {ERROR_GROUPS}, n, NULL)) AS users, max(IF(left_out = {ERROR_GROUPS}, a, NULL)) AS gain,
                 sqrt((count_if(has_rows) - 1) * var_pop(IF(has_rows, a, NULL))) AS std_error
          FROM areas GROUP BY model_tag
        )
        SELECT *, gain - 1.96D * std_error AS low, gain + 1.96D * std_error AS high, gain - 1.96D * std_error > 0 AS beats_random FROM gains
        """,
        sizes=sizes,
    )


# Reference SQL (DuckDB).

CALIBRATED_UPLIFT_SQL = """
WITH s AS (SELECT DISTINCT unit_id, model_tag, p_treated AS p, p_control AS c FROM arm_scores),
n AS (SELECT count(*) FILTER (treatment = 1 AND conversion = 1)::DOUBLE AS y1, count(*) FILTER (treatment = 1 AND conversion = 0)::DOUBLE AS z1,
             count(*) FILTER (treatment = 0 AND conversion = 1)::DOUBLE AS y0, count(*) FILTER (treatment = 0 AND conversion = 0)::DOUBLE AS z0
      FROM ad_trial),
r AS (SELECT unit_id, model_tag,
             CASE WHEN NOT isnan(p) AND NOT isnan(c) THEN p * y1 / nullif(p * y1 + (1 - p) * z1, 0) END AS p_treated,
             CASE WHEN NOT isnan(p) AND NOT isnan(c) THEN c * y0 / nullif(c * y0 + (1 - c) * z0, 0) END AS p_control FROM s, n)
SELECT *, p_treated - p_control AS uplift_score FROM r
"""

COMPARE_MODEL_DECISIONS_SQL = """
WITH s AS (SELECT DISTINCT unit_id, model_tag, p_treated - p_control > 0 AS shows FROM arm_scores
           WHERE NOT isnan(p_treated) AND NOT isnan(p_control)),
r AS (SELECT a.shows AS current_shows, b.shows AS candidate_shows, count(*) AS users,
             100.0 * avg(conversion) FILTER (treatment = 1) AS treated_rate, 100.0 * avg(conversion) FILTER (treatment = 0) AS control_rate
      FROM s a JOIN s b USING (unit_id) JOIN ad_trial USING (unit_id)
      WHERE a.model_tag = 'tl-2026-02-b' AND b.model_tag = 'tl-2026-03-shadow' GROUP BY ALL)
SELECT *, treated_rate - control_rate AS realized_uplift FROM r
"""

CHOOSE_TARGETING_THRESHOLD_SQL = HOLDOUT_SQL_CTE + """
, p AS (SELECT DISTINCT score FROM h),
c AS (SELECT p.score, count(*) AS users, count(*) FILTER (treatment = 1) AS nt, count(*) FILTER (treatment = 0) AS nc,
             coalesce(sum(conversion) FILTER (treatment = 1), 0) AS yt, coalesce(sum(conversion) FILTER (treatment = 0), 0) AS yc
      FROM p JOIN h ON h.score >= p.score GROUP BY p.score),
n AS (SELECT score, users, yt - CASE WHEN nc > 0 THEN yc::DOUBLE * nt / nc ELSE 0 END AS gained, gained - 0.001::DOUBLE * nt AS net FROM c),
b AS (SELECT * FROM n WHERE net > 0 ORDER BY net DESC, score DESC LIMIT 1)
SELECT score AS threshold, coalesce(users, 0) AS users, coalesce(gained, 0) AS incremental_conversions, coalesce(net, 0) AS net_conversions
FROM (SELECT 1) LEFT JOIN b ON true
"""

QINI_UNCERTAINTY_SQL = """
WITH s AS (SELECT DISTINCT unit_id, model_tag, p_treated - p_control AS score FROM arm_scores WHERE NOT isnan(p_treated) AND NOT isnan(p_control)),
h AS (SELECT s.*, treatment, conversion, (unit_id % 20 + 20) % 20 AS own FROM s JOIN ad_trial USING (unit_id)),
subsets AS (SELECT DISTINCT model_tag, own AS g FROM h UNION ALL SELECT DISTINCT model_tag, -1 FROM h),
r AS (SELECT model_tag, g, treatment, conversion, row_number() OVER (PARTITION BY model_tag, g ORDER BY score DESC, unit_id) AS rank,
             count(*) OVER (PARTITION BY model_tag, g) AS n FROM h JOIN subsets USING (model_tag) WHERE own <> g),
q AS (SELECT model_tag, g, n, p, count(*) FILTER (treatment = 1) AS nt, count(*) FILTER (treatment = 0) AS nc,
             coalesce(sum(conversion) FILTER (treatment = 1), 0) AS yt, coalesce(sum(conversion) FILTER (treatment = 0), 0) AS yc
      FROM r, range(10, 101, 10) t(p) WHERE rank <= p * (n - 1) // 100 + 1 GROUP BY model_tag, g, n, p),
v AS (SELECT *, yt - CASE WHEN nc > 0 THEN yc::DOUBLE * nt / nc ELSE 0 END AS q FROM q),
x AS (SELECT *, coalesce(lag(q) OVER (PARTITION BY model_tag, g ORDER BY p), 0) AS before FROM v),
a AS (SELECT model_tag, g, n, (sum(0.1::DOUBLE * (q + before) / 2) - max_by(q, p) / 2) / n AS a FROM x GROUP BY model_tag, g, n),
f AS (SELECT model_tag, max(n) AS users, max(a) FILTER (g = -1) AS gain,
             sqrt((count(*) - 2) * var_pop(a) FILTER (g >= 0)) AS std_error FROM a GROUP BY model_tag)
SELECT *, gain - 1.96 * std_error AS low, gain + 1.96 * std_error AS high, gain - 1.96 * std_error > 0 AS beats_random FROM f
"""
