"""How many different users the scoring endpoint sees, from a small stored summary of each day.

A user is known by the twelve feature values alone. Each day's users are kept
as a sketch of a fixed size. Sketches of several days merge into one that
counts a returning user once, so a new day never needs the earlier requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftkit.functions.sql import q, run, utc_day
from upliftkit.schema import FEATURES
from upliftkit.sources.requests import parse_requests

#: Binary logarithm of a sketch's size: 2**15 cells count with an error of 0.6%.
PRECISION = 15

SUMMARIES = "valid_rows long, users binary, day date"


def add_days(requests: DataFrame, store: str, features=FEATURES) -> None:
    """Summarize the days of ``requests`` and put them in ``store``, in place of earlier summaries of the same days.

    ``requests`` must hold all of a day's rows. A day belongs to the UTC date
    of arrival.
    """
    # Adding 0 makes equal numbers of -0 and 0.
    user = ", ".join(f"{q(f)} + 0D" for f in features)
    days = run(
        parse_requests(requests, features),
        f"""
        SELECT count_if(is_valid) AS valid_rows, hll_sketch_agg(IF(is_valid, xxhash64({user}), NULL), {PRECISION}) AS users, {utc_day('received_at')} AS day
        FROM {{t}} GROUP BY day
        """,
    )
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def daily_profile(spark: SparkSession, store: str) -> DataFrame:
    """``(day, valid_rows, users, users_to_date)`` of every stored day with a valid request.

    A sketch that was merged counts by what it holds alone. One that was not
    also goes by the order of its rows, so each is merged with itself: then the
    numbers do not depend on how the days were loaded.
    """
    days = spark.read.schema(SUMMARIES).parquet(store).where("valid_rows > 0")
    return run(
        days,
        """
        SELECT day, valid_rows, hll_sketch_estimate(hll_union(users, users)) AS users,
               hll_sketch_estimate(hll_union(all_users, all_users)) AS users_to_date
        FROM (SELECT *, hll_union_agg(users) OVER (ORDER BY day) AS all_users FROM {t})
        """,
    )
