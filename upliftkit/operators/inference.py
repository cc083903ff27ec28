"""How certain the experiment's effects are: chance ranges, regression adjustment, and the effect of really seeing the ad.

Every operator needs one to three aggregations of the whole table. What is
left, at most a few hundred numbers whatever the table's size, is worked out on
the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from upliftkit.functions.sql import finite, q, run
from upliftkit.operators.effects import CONVERSION_GIVEN_VISIT, CONVERSION_RATE, VISIT_RATE
from upliftkit.schema import DEFAULT_ROLES, Roles

#: Draws that a chance range is read from.
DRAWS = 20_000

#: Standard errors to each side of an effect.
REACH = 1.96


def _funnel_quantities(cells: dict[tuple[int, int, int], np.ndarray]) -> dict[tuple[str, str], np.ndarray]:
    """Rates, effects and lifts from counts by ``(treatment, visit, conversion)``; NaN where undefined."""

    def total(**wanted: int) -> np.ndarray:
        names = ("treatment", "visit", "conversion")
        return sum(n for cell, n in cells.items() if all(cell[names.index(k)] == v for k, v in wanted.items()))

    stages = {VISIT_RATE: ({"visit": 1}, {}), CONVERSION_RATE: ({"conversion": 1}, {}), CONVERSION_GIVEN_VISIT: ({"visit": 1, "conversion": 1}, {"visit": 1})}
    out = {}
    with np.errstate(invalid="ignore", divide="ignore"):
        for metric, (hits, of) in stages.items():
            control, treated = (100.0 * total(treatment=arm, **hits) / total(treatment=arm, **of) for arm in (0, 1))
            out[metric, "control"], out[metric, "treated"], out[metric, "effect"] = control, treated, treated - control
            if metric != CONVERSION_GIVEN_VISIT:
                lift = np.where(control == 0, 0.0, 100 * (treated - control) / control)
                out[metric, "lift"] = np.where(np.isnan(treated - control), np.nan, lift)
    return out


def effect_intervals(trial: DataFrame, draws: int = DRAWS, seed: int = 42, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(metric, quantity, value, low, high)``: every funnel rate, effect and lift with its range of chance.

    The range holds the middle 95% of what other samples of the same size
    would show, drawn from the rows with replacement. All quantities follow
    from eight counts, and so do those of a draw: its counts are multinomial.
    So the table is read once, however many draws are made. Draws in which a
    quantity is undefined do not count for it.
    """
    t, v, y = (q(c) for c in (roles.treatment, roles.visit, roles.label))
    found = run(trial, f"SELECT {t} AS t, {v} AS v, {y} AS y, count(1) AS n FROM {{t}} GROUP BY ALL").collect()
    counts = {(a, b, c): 0 for a in (0, 1) for b in (0, 1) for c in (0, 1)} | {(r.t, r.v, r.y): r.n for r in found}
    size = sum(counts.values())
    values = _funnel_quantities({cell: np.array([n]) for cell, n in counts.items()})
    drawn = np.random.default_rng(seed).multinomial(size, np.array(list(counts.values())) / max(size, 1), draws)
    samples = _funnel_quantities(dict(zip(counts, drawn.T)))
    rows = []
    for (metric, quantity), value in values.items():
        defined = samples[metric, quantity][~np.isnan(samples[metric, quantity])]
        if np.isnan(value[0]) or not len(defined):
            rows.append((metric, quantity, None, None, None))
            continue
        # Both ends are values of some draw, since counts of rare events leave few different ones.
        low, high = (side * np.quantile(side * defined, 0.025, method="inverted_cdf") for side in (1, -1))
        rows.append((metric, quantity, float(value[0]), float(low), float(high)))
    return trial.sparkSession.createDataFrame(rows, "metric string, quantity string, value double, low double, high double")


def exposure_effect(trial: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(outcome, exposure_gap, effect_pp, std_error_pp, low, high)``: what the ad does to users who see it.

    The difference between the arms is due to the few assigned users who saw
    the ad, so it is divided by the difference in exposure (an instrumental
    variable estimate). Null where the arms do not differ in exposure.
    """
    t, e = q(roles.treatment), f"CAST({q(roles.exposure)} AS DOUBLE)"
    sums, rows = [], []
    for i, outcome in enumerate((roles.visit, roles.label)):
        for arm in (0, 1):
            y, x = (f"IF({t} = {arm}, {v}, NULL)" for v in (f"CAST({q(outcome)} AS DOUBLE)", e))
            sums.append(
                f"avg({y}) AS y{arm}_{i}, avg({x}) AS e{arm}_{i}, count({y}) AS n{arm}_{i}, var_pop({y}) AS vy{arm}_{i}, "
                f"var_pop({x}) AS ve{arm}_{i}, covar_pop({y}, {x}) AS c{arm}_{i}"
            )
        rows.append(f"struct('{outcome}' AS outcome, e1_{i} - e0_{i} AS gap, y1_{i} - y0_{i} AS dy, " + ", ".join(
            f"{name}{arm}_{i} AS {name}{arm}" for arm in (0, 1) for name in ("n", "vy", "ve", "c")) + ")")
    spread = " + ".join(f"greatest(0D, vy{a} - 2 * b * c{a} + b * b * ve{a}) / n{a}" for a in (0, 1))
    return run(
        trial,
        f"""
        WITH found AS (SELECT inline(array({', '.join(rows)})) FROM (SELECT {', '.join(sums)} FROM {{t}})),
        effects AS (SELECT *, IF(gap <> 0, dy / gap, NULL) AS b FROM found),
        errors AS (
          SELECT outcome, gap AS exposure_gap, 100 * b AS effect_pp, IF(gap <> 0, 100 * sqrt({spread}) / abs(gap), NULL) AS std_error_pp
          FROM effects)
        SELECT *, effect_pp - {REACH}D * std_error_pp AS low, effect_pp + {REACH}D * std_error_pp AS high FROM errors
        """,
    )


def adjusted_effect(trial: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(outcome, effect_pp, std_error_pp, low, high, plain_effect_pp, plain_std_error_pp)``.

    The effect of assignment from a least-squares fit on the features too,
    which takes out the differences in outcome that they explain, with errors
    that hold when the outcomes' variance differs between users. Rows with an
    invalid feature are left out. Three passes: each feature's mean and spread,
    sums of products of the standardized features, and the squared errors.
    """
    t = f"CAST({q(roles.treatment)} AS DOUBLE)"
    outcomes = (roles.visit, roles.label)
    valid = trial.where(" AND ".join(finite(q(f)) for f in roles.features))
    spread = ", ".join(f"avg({q(f)}) AS m{i}, stddev_pop({q(f)}) AS s{i}, min({q(f)}) < max({q(f)}) AS varies{i}" for i, f in enumerate(roles.features))
    seen = run(valid, f"SELECT count_if({t} = 0) AS n0, count_if({t} = 1) AS n1, {spread} FROM {{t}}").first()
    spark, schema = trial.sparkSession, "outcome string, " + ", ".join(
        f"{c} double" for c in ("effect_pp", "std_error_pp", "low", "high", "plain_effect_pp", "plain_std_error_pp")
    )
    if not seen.n0 or not seen.n1:
        return spark.createDataFrame([(o, *[None] * 6) for o in outcomes], schema)

    # Products of all pairs: a constant, treatment, the standardized features, then the outcomes.
    features = [f"({q(f)} - {seen[f'm{i}']!r}D) / {seen[f's{i}']!r}D" for i, f in enumerate(roles.features) if seen[f"varies{i}"] and seen[f"s{i}"]]
    columns = ["1D", t, *features]
    x = [*columns, *(f"CAST({q(o)} AS DOUBLE)" for o in outcomes)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    named = ", ".join(f"{sql} AS x{i}" for i, sql in enumerate(x))
    sums = run(valid, f"SELECT {', '.join(f'sum(x{i} * x{j})' for i, j in pairs)} FROM (SELECT {named} FROM {{t}})").first()
    products = np.zeros((len(x), len(x)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total

    # A feature joins the fit unless those before it explain it.
    used = [0, 1]
    for j in range(2, len(columns)):
        explained = products[j, used] @ np.linalg.solve(products[np.ix_(used, used)], products[used, j])
        if products[j, j] - explained > 1e-9 * products[j, j]:
            used.append(j)

    def line(weights: np.ndarray, fit: list[int]) -> str:
        return " + ".join(f"({float(w)!r}D) * x{j}" for w, j in zip(weights, fit))

    effects, errors = [], []
    for y in range(len(columns), len(x)):
        for fit in (used, [0, 1]):
            inverse = np.linalg.inv(products[np.ix_(fit, fit)])
            weights = inverse @ products[fit, y]
            effects.append(100 * float(weights[1]))
            # Treatment's entry of the robust covariance is one sum: its row of the inverse times each row's error.
            errors.append(f"sum(power((x{y} - ({line(weights, fit)})) * ({line(inverse[1], fit)}), 2))")
    found = run(valid, f"SELECT {', '.join(errors)} FROM (SELECT {named} FROM {{t}})").first()
    errors = [100 * float(np.sqrt(e)) for e in found]
    rows = []
    for k, outcome in enumerate(outcomes):
        (effect, plain), (error, plain_error) = effects[2 * k : 2 * k + 2], errors[2 * k : 2 * k + 2]
        rows.append((outcome, effect, error, effect - REACH * error, effect + REACH * error, plain, plain_error))
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB).

EXPOSURE_EFFECT_SQL = """
WITH y AS (SELECT 'visit' AS outcome, visit AS y, treatment, exposure FROM ad_trial
           UNION ALL SELECT 'conversion', conversion, treatment, exposure FROM ad_trial),
d AS (SELECT outcome, avg(exposure) FILTER (treatment = 1) - avg(exposure) FILTER (treatment = 0) AS gap,
             (avg(y) FILTER (treatment = 1) - avg(y) FILTER (treatment = 0)) / nullif(gap, 0) AS b FROM y GROUP BY outcome),
s AS (SELECT outcome, gap, b, 100 * sqrt(var_pop(y - b * exposure) FILTER (treatment = 1) / count(*) FILTER (treatment = 1)
             + var_pop(y - b * exposure) FILTER (treatment = 0) / count(*) FILTER (treatment = 0)) / abs(gap) AS e
      FROM y JOIN d USING (outcome) GROUP BY outcome, gap, b)
SELECT outcome, gap AS exposure_gap, 100 * b AS effect_pp, e AS std_error_pp, 100 * b - 1.96 * e AS low, 100 * b + 1.96 * e AS high FROM s
"""
