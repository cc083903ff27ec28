"""Column roles and declared schemas of the experiment data."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

#: The twelve anonymous user features, in numeric order (f2 before f10).
FEATURES: tuple[str, ...] = tuple(f"f{i}" for i in range(12))

#: The four 0/1 flag columns of the experiment, in table order.
FLAGS: tuple[str, ...] = ("treatment", "conversion", "visit", "exposure")


@dataclass(frozen=True)
class Roles:
    """Names of the columns an operator reads; defaults match the experiment table."""

    unit_id: str = "unit_id"
    treatment: str = "treatment"
    label: str = "conversion"
    visit: str = "visit"
    exposure: str = "exposure"
    features: tuple[str, ...] = field(default=FEATURES)

    @property
    def flags(self) -> tuple[str, ...]:
        return (self.treatment, self.label, self.visit, self.exposure)

    @property
    def data_columns(self) -> tuple[str, ...]:
        """The columns that describe an observation: features and flags, not the id."""
        return tuple(self.features) + self.flags


DEFAULT_ROLES = Roles()


def trial_schema(roles: Roles = DEFAULT_ROLES) -> T.StructType:
    """Declared schema of the experiment table: id, features, then flags."""
    return T.StructType(
        [T.StructField(roles.unit_id, T.LongType(), False)]
        + [T.StructField(f, T.DoubleType(), True) for f in roles.features]
        + [
            T.StructField(c, T.IntegerType(), False)
            for c in (roles.treatment, roles.label, roles.visit, roles.exposure)
        ]
    )


#: Raw CSV export: one row per text line of an export file.
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

#: Calls to the scoring endpoint.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("client", T.StringType(), False),
        T.StructField("sent_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

#: Stored holdout predictions of earlier model versions.
ARM_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType(), False),
        T.StructField("model_tag", T.StringType(), False),
        T.StructField("p_treated", T.DoubleType(), True),
        T.StructField("p_control", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
    ]
)

#: Saved feature order of each model version.
MODEL_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("model_tag", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
    ]
)

#: Stored report bundle, one row per text line of each CSV file.
REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
