"""Preparing the experiment for training: feature projection, validation, split and weights."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upliftkit.functions.sql import finite, lit, q, run
from upliftkit.schema import DEFAULT_ROLES, Roles

#: Bits of ``split_key``.
HASH_BITS = 53
#: Leading bits of the hash by which one pass counts rows: a few thousand counts for each class.
COUNTED_BITS = 12
#: So many keys of a class are put in order at once; more are counted first.
ORDERED_KEYS = 10_000


class UnknownModel(KeyError):
    """A model version that the saved feature orders do not list."""


def model_feature_order(model_features: DataFrame, model_tag: str) -> list[str]:
    """The saved, ordered feature list of one model version (a few dozen names at most)."""
    rows = (
        model_features.where(F.col("model_tag") == model_tag)
        .dropDuplicates(["model_tag", "position"])
        .orderBy("position")
        .select("feature")
        .collect()
    )
    if not rows:
        raise UnknownModel(f"model tag {model_tag!r} is not listed in the saved feature orders")
    return [r.feature for r in rows]


def select_features(
    df: DataFrame, features: list[str], roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """``unit_id`` then ``features`` in the given order, values unchanged; never flags or outcomes."""
    return df.select(roles.unit_id, *features)


def validity_sql(features) -> list[str]:
    """SQL for ``n_bad``, ``is_valid`` and ``first_bad`` (first in the given feature order)."""
    n_bad = " + ".join(f"IF({finite(q(f))}, 0, 1)" for f in features)
    first = "CASE " + " ".join(f"WHEN NOT {finite(q(f))} THEN {lit(f)}" for f in features) + " END"
    return [f"CAST({n_bad} AS INT) AS n_bad", f"({n_bad}) = 0 AS is_valid", f"{first} AS first_bad"]


def validate_features(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(unit_id, n_bad, is_valid, first_bad)``: a row is valid when all features are finite numbers.

    This is the scoring endpoint's rule (every feature required and numeric),
    applied to table rows; nothing is dropped or changed.
    """
    return run(df, f"SELECT {q(roles.unit_id)}, {', '.join(validity_sql(roles.features))} FROM {{t}}")


def split_quotas(counts: dict, test_share: float) -> dict:
    """Test rows of each class, by largest remainder, from ``{label: rows}``.

    The test part has ``T = ceil(share * N)`` rows. Each class gets
    ``floor(T * n_c / N)``; the rows still missing go to the largest
    remainders, the larger label first on equal remainders. Whole numbers keep
    this exact for a table of any size.
    """
    n = sum(counts.values())
    if not n:
        return {}
    total = math.ceil(Fraction(str(test_share)) * n)
    quotas = {c: total * n_c // n for c, n_c in counts.items()}
    order = sorted(counts, key=lambda c: (total * counts[c] % n, c is not None, c), reverse=True)
    for c in order[: total - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def split_key(unit_id: str, seed: int) -> Column:
    """Seeded hash of the unit id: the order in which a class's rows join the test part.

    Kept to 53 bits so that it is exact as a double.
    """
    return F.shiftright(F.xxhash64(F.lit(seed), F.col(unit_id)), 11)


def count_parts(keyed: DataFrame, label: str, bits: int) -> list:
    """Rows of each label value by ``_part``, the hash without its last ``bits`` bits."""
    return keyed.groupBy(label, F.shiftright("_h", bits).alias("_part")).count().collect()


def class_thresholds(keyed: DataFrame, label: str, unit_id: str, quotas: dict, counted: list | None = None) -> dict:
    """For each label value, the largest ``(_h, unit_id)`` key among its ``quota`` smallest.

    Exact selection without sorting the table: rows are counted by the leading
    bits of the hash, which leaves a narrow range of hashes for each class, and
    again within that range while it holds many rows. Only the keys of the last
    ranges are put in order. ``quotas`` are ``{label: (rows, quota)}``, and
    ``counted`` the rows by leading bits if they were counted already. Returns
    ``{label: (h, unit_id)}``, where a class with quota 0 is absent.
    """
    # The first and last hash of each class's range, the rows in it, and the wanted key's place among them.
    half = 1 << (HASH_BITS - 1)
    ranges = {c: (-half, half - 1, n, quota) for c, (n, quota) in quotas.items() if quota > 0 and c is not None}
    if not ranges:
        return {}

    def within(classes) -> Column:
        return reduce(Column.__or__, [(F.col(label) == F.lit(c)) & F.col("_h").between(*ranges[c][:2]) for c in classes])

    bits = HASH_BITS
    while bits and (wide := [c for c in ranges if ranges[c][2] > ORDERED_KEYS]):
        bits = max(0, bits - COUNTED_BITS)
        counted = counted or count_parts(keyed.where(within(wide)), label, bits)
        for c in wide:
            place = ranges[c][3]
            for part, n in sorted((r["_part"], r["count"]) for r in counted if r[label] == c):
                if place <= n:
                    ranges[c] = part << bits, ((part + 1) << bits) - 1, n, place
                    break
                place -= n
        counted = None
    keys = keyed.where(within(ranges)).groupBy(label, "_h", unit_id).count().collect()
    cuts = {}
    for c, (*_, place) in ranges.items():
        for r in sorted((r for r in keys if r[label] == c), key=lambda r: (r["_h"], r[unit_id] is not None, r[unit_id])):
            place -= r["count"]
            if place <= 0:
                cuts[c] = r["_h"], r[unit_id]
                break
    return cuts


def stratified_split(
    df: DataFrame,
    test_share: float = 0.2,
    seed: int = 42,
    roles: Roles = DEFAULT_ROLES,
    keep=(),
) -> DataFrame:
    """``(unit_id, conversion, split)``: an exact, stratified train/test split.

    The test part has exactly ``ceil(share * N)`` rows, shared among label
    values by largest remainder. Within a label, rows enter the test part in
    order of a seeded hash of ``unit_id`` (ties by ``unit_id``), so membership
    depends only on the seed and the ids, never on partitioning. The table is
    never sorted: each label's cut is found by selection (``class_thresholds``)
    and the split is a per-row comparison with that cut.
    """
    label, uid = roles.label, roles.unit_id
    keyed = df.select(uid, label, *keep, split_key(uid, seed).alias("_h"))
    keys = keyed.select(uid, label, "_h")
    # One pass counts the classes and the leading bits of their hashes.
    counted = count_parts(keys, label, HASH_BITS - COUNTED_BITS)
    counts = Counter()
    for r in counted:
        counts[r[label]] += r["count"]
    quotas = {c: (counts[c], quota) for c, quota in split_quotas(counts, test_share).items()}
    cuts = class_thresholds(keys, label, uid, quotas, counted)
    key = F.struct(F.col("_h"), F.col(uid))
    is_test = F.lit(False)
    for c, (h, u) in cuts.items():
        cut = F.struct(F.lit(h).cast("long").alias("_h"), F.lit(u).cast(df.schema[uid].dataType).alias(uid))
        is_test = F.when(F.col(label) == F.lit(c), key <= cut).otherwise(is_test)
    split = F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    return keyed.select(uid, label, *keep, split.alias("split"))


def balanced_weights(df: DataFrame, roles: Roles = DEFAULT_ROLES, keep=()) -> DataFrame:
    """``(unit_id, treatment, conversion, weight)``: ``n_a / (k_a * n_ac)`` within each arm.

    ``n_a`` counts the arm's rows, ``n_ac`` those with label ``c`` and ``k_a``
    the label values present in the arm, so both classes weigh equally in each
    arm's model. The weights, one row for each arm and label, go to every task:
    if the users were sorted by arm and label instead, most would meet in one.
    """
    t, y = roles.treatment, roles.label
    counts = df.groupBy(t, y).agg(F.count(F.lit(1)).alias("_nac"))
    arm = Window.partitionBy(t)
    w = counts.select(
        t, y, (F.sum("_nac").over(arm) / (F.count(F.lit(1)).over(arm) * F.col("_nac"))).alias("weight")
    )
    joined = df.select(roles.unit_id, t, y, *keep).join(F.broadcast(w), [t, y])
    return joined.select(roles.unit_id, t, y, *keep, "weight")


# Reference SQL (DuckDB).

_FEATURE_LIST = ["f0", "f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9", "f10", "f11"]


def _dk_bad(f: str) -> str:
    return f"({f} IS NULL OR NOT isfinite({f}))"


VALIDATE_FEATURES_SQL = (
    "SELECT unit_id, CAST("
    + " + ".join(f"CAST({_dk_bad(f)} AS INTEGER)" for f in _FEATURE_LIST)
    + " AS INTEGER) AS n_bad, ("
    + " + ".join(f"CAST({_dk_bad(f)} AS INTEGER)" for f in _FEATURE_LIST)
    + ") = 0 AS is_valid, CASE "
    + " ".join(f"WHEN {_dk_bad(f)} THEN '{f}'" for f in _FEATURE_LIST)
    + " END AS first_bad FROM ad_trial"
)

BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT treatment, conversion, count(*) AS nac FROM ad_trial GROUP BY ALL),
w AS (
  SELECT treatment, conversion,
         sum(nac) OVER (PARTITION BY treatment) / (count(*) OVER (PARTITION BY treatment) * CAST(nac AS DOUBLE)) AS weight
  FROM c
)
SELECT a.unit_id, a.treatment, a.conversion, w.weight FROM ad_trial a JOIN w USING (treatment, conversion)
"""

SELECT_FEATURES_SQL = """
SELECT unit_id, f0, f1, f10, f11, f2, f3, f4, f5, f6, f7, f8, f9 FROM ad_trial
"""
