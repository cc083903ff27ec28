"""Small made-up experiment tables with a planted effect, for fast model and stream tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

FEATURES = [f"f{i}" for i in range(12)]


def experiment(n: int = 4000, seed: int = 7) -> pd.DataFrame:
    """Made-up users: f0 drives the base rate, f1 decides who the ad helps."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 12))
    t = (rng.random(n) < 0.6).astype("int32")
    base = 1 / (1 + np.exp(-(1.5 * x[:, 0] - 1.0)))
    lift = np.where(x[:, 1] > 0, 0.25, -0.1) * t
    y = (rng.random(n) < np.clip(base + lift, 0, 1)).astype("int32")
    df = pd.DataFrame(x, columns=FEATURES)
    df.insert(0, "unit_id", np.arange(1, n + 1, dtype="int64") * 3)
    df["treatment"] = t
    df["conversion"] = y
    df["visit"] = np.maximum(y, (rng.random(n) < 0.2).astype("int32"))
    df["exposure"] = (t * (rng.random(n) < 0.3)).astype("int32")
    df.loc[5, "f3"] = np.nan
    df.loc[6, "f7"] = np.inf
    return df


def request_batches(users: pd.DataFrame) -> list[pd.DataFrame]:
    """Three files of made-up endpoint calls with redeliveries and broken bodies."""
    start = datetime(2026, 3, 2)
    rows = []
    for i, r in enumerate(users.head(60).itertuples(index=False)):
        body = json.dumps({f: float(getattr(r, f)) for f in FEATURES})
        rows.append((1000 + i, "web" if i % 3 else "batch", start + timedelta(minutes=i), body))
    bad = [
        (2000, "web", start + timedelta(minutes=5), '{"f0": 1'),
        (2001, "batch", start + timedelta(minutes=6), "[1, 2]"),
        (2002, "web", start + timedelta(minutes=7), json.dumps({f: 1.0 for f in FEATURES[:11]})),
    ]
    first = rows[:30] + bad + [rows[3]]
    second = rows[30:] + [
        (1007, rows[7][1], start + timedelta(days=1), rows[7][3]),
        (2000, "web", start + timedelta(days=1), '{"f0": 1'),
    ]
    third = [(1040, rows[40][1], start + timedelta(days=2), rows[40][3])]

    def frame(items):
        return pd.DataFrame(
            {
                "request_id": pd.Series([a for a, _, _, _ in items], dtype="int64"),
                "client": [b for _, b, _, _ in items],
                "sent_at": [c - timedelta(seconds=1) for _, _, c, _ in items],
                "received_at": [c for _, _, c, _ in items],
                "body": [d for _, _, _, d in items],
            }
        )

    return [frame(first), frame(second), frame(third)]
