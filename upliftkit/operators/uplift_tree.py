"""Groups of users whom the ad moves more or less, as a small tree of feature thresholds.

The candidate thresholds are each feature's deciles, so a row's features
become a dozen small numbers. Each level of the tree is then one
aggregation: the counts of every node, feature and tenth, added up in each
task first. They do not grow with the table, and the best splits follow from
them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from upliftkit.functions.sql import finite, q, run
from upliftkit.operators.checks import feature_deciles
from upliftkit.schema import DEFAULT_ROLES, Roles

#: Levels of splits; the nodes behind the last one are not split.
DEPTH = 3

#: Least share of all treated and of all control users on each side of a split.
LEAST_SHARE = 0.05

Counts = tuple[int, int, int, int]


def _uplift(counts: Counts) -> float | None:
    """Percentage points between the arms' rates, from treated and control users and their conversions."""
    nt, nc, yt, yc = counts
    return 100 * (yt / nt - yc / nc) if nt and nc else None


def best_split(tenths: dict[int, dict[int, Counts]], thresholds: list[list[float]], least: tuple[float, float]) -> tuple[int, int] | None:
    """The feature and threshold (by place) with the highest gain, from a node's counts by feature and tenth."""
    best = None
    for feature, cuts in enumerate(thresholds):
        counts = [tenths[feature].get(b, (0, 0, 0, 0)) for b in range(len(cuts) + 1)]
        running = list(accumulate(counts, lambda a, b: tuple(x + y for x, y in zip(a, b))))
        for place, low in enumerate(running[:-1]):
            high = tuple(x - y for x, y in zip(running[-1], low))
            if any(side[arm] < least[arm] for side in (low, high) for arm in (0, 1)):
                continue
            uplifts = _uplift(low), _uplift(high)
            if None in uplifts:
                continue
            users = [side[0] + side[1] for side in (low, high)]
            gain = users[0] / sum(users) * (users[1] / sum(users)) * (uplifts[0] - uplifts[1]) ** 2
            if gain > 0 and (best is None or gain > best[0]):
                best = gain, feature, place
    return best and best[1:]


def _level_counts(rows: DataFrame, thresholds: list[list[float]], splits: dict[int, tuple[int, int]], level: int) -> DataFrame:
    """``(node, feature, tenth, nt, nc, yt, yc)`` for the nodes of a level, from rows of ``t``, ``y`` and the features ``_0``, ``_1``, ..."""
    shape = 2**level, len(thresholds), 1 + max(map(len, thresholds))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((5, *shape), "i8")
        for rows in batches:
            tenths = [np.searchsorted(cuts, rows[f"_{i}"].to_numpy("f8")) for i, cuts in enumerate(thresholds)]
            node = np.ones(len(rows), "i8")
            for n, (f, place) in sorted(splits.items()):
                node = np.where(node == n, 2 * n + (tenths[f] > place), node)
            here, t, y = node >= shape[0], rows["t"].to_numpy(), rows["y"].to_numpy()
            for sums, who in zip(total, (here, here & (t == 1), here & (t == 0), here & (t == 1) & (y == 1), here & (t == 0) & (y == 1))):
                at = np.flatnonzero(who)
                start = (node[at] - shape[0]) * shape[2]
                for f, tenth in enumerate(tenths):
                    sums[:, f] += np.bincount(start + tenth[at], minlength=shape[0] * shape[2]).reshape(shape[0], shape[2])
        node, feature, tenth = np.nonzero(total[0])
        counts = dict(zip(("nt", "nc", "yt", "yc"), total[1:, node, feature, tenth]))
        yield pd.DataFrame({"node": node + shape[0], "feature": feature, "tenth": tenth, **counts})

    found = rows.mapInPandas(count, "node int, feature int, tenth int, nt long, nc long, yt long, yc long")
    return found.groupBy("node", "feature", "tenth").sum("nt", "nc", "yt", "yc")


def uplift_tree(trial: DataFrame, depth: int = DEPTH, least_share: float = LEAST_SHARE, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(node, feature, threshold, users, uplift)`` of every node of the tree.

    Node 1 holds all users with valid features. Of node i, those with
    ``feature <= threshold`` go to node 2i and the others to node 2i + 1. A
    split must leave ``least_share`` of all treated and of all control users on
    each side; of the possible ones, the one whose sides differ most in uplift
    is taken, weighted by their shares. Ties go to the first feature, then to
    the lowest threshold.
    """
    features = list(roles.features)
    valid = trial.where(" AND ".join(finite(q(f)) for f in features))
    deciles = feature_deciles(valid, features)
    thresholds = [deciles[f] for f in features]
    t, y = q(roles.treatment), q(roles.label)
    rows = run(valid, f"SELECT {t} AS t, {y} AS y, {', '.join(f'CAST({q(f)} AS DOUBLE) AS _{i}' for i, f in enumerate(features))} FROM {{t}}")

    found, least = {}, (0.0, 0.0)
    splits: dict[int, tuple[int, int]] = {}
    for level in range(depth + 1):
        counts: dict[int, dict[int, dict[int, Counts]]] = {}
        for n, feature, tenth_of, *own in _level_counts(rows, thresholds, splits, level).collect():
            counts.setdefault(n, {}).setdefault(feature, {})[tenth_of] = tuple(own)
        for n, by_feature in counts.items():
            total = tuple(map(sum, zip(*by_feature[0].values())))
            found[n] = total
            if level == 0:
                least = least_share * total[0], least_share * total[1]
            if level < depth and (split := best_split(by_feature, thresholds, least)):
                splits[n] = split
        if not any(n >= 2**level for n in splits):
            break
    out = []
    for n, (nt, nc, yt, yc) in sorted(found.items()):
        feature, place = splits.get(n, (None, None))
        threshold = None if feature is None else thresholds[feature][place]
        out.append((n, None if feature is None else features[feature], threshold, nt + nc, _uplift((nt, nc, yt, yc))))
    return trial.sparkSession.createDataFrame(out, "node int, feature string, threshold double, users long, uplift double")
