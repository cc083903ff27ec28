"""Analysis jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the work itself is
in ``upliftkit.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftkit.config import scratch_path, table_path
from upliftkit.operators import binning, campaigns, checks, effects, evaluation, inference, prepare, profile, projection, scores
from upliftkit.operators import holdout as holdout_ops
from upliftkit.operators import uplift_tree as tree
from upliftkit.operators.holdout import DEFAULT_MODEL_TAG
from upliftkit.plans import tables
from upliftkit.sources import trial as trial_source
from upliftkit.sources.bucketed import bucket_count, in_buckets


# Treatment effects over the whole experiment.

def visit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.visit_rate(tables.trial(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.conversion_rate(tables.trial(spark, data_dir))


def conversion_given_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.conversion_given_visit(tables.trial(spark, data_dir))


def funnel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.funnel_table(tables.trial(spark, data_dir))


def average_treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.average_treatment_effect(tables.trial(spark, data_dir))


def relative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.relative_lift(tables.trial(spark, data_dir))


def users_per_extra_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.users_per_extra_conversion(tables.trial(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.correlation_matrix(tables.trial(spark, data_dir))


# Profiling.

def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_shape(tables.trial(spark, data_dir))


def arm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.arm_distribution(tables.trial(spark, data_dir))


def outcome_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outcome_prevalence(tables.trial(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values(tables.trial(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.exact_duplicates(tables.trial(spark, data_dir))


def feature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_duplicates(tables.trial(spark, data_dir))


def approx_distinct_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_feature_vectors(tables.trial(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_feature_quantiles(tables.trial(spark, data_dir))


# Evaluation of a stored model version on its holdout.

def scored_holdout(spark: SparkSession, data_dir: str, model_tag: str | None = DEFAULT_MODEL_TAG) -> DataFrame:
    """One model version's stored probabilities joined to its holdout users' outcomes."""
    return holdout_ops.join_holdout_scores(
        tables.trial(spark, data_dir), tables.arm_scores(spark, data_dir), model_tag
    )


def join_holdout_scores(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return scored_holdout(spark, data_dir, model_tag)


def bucketed_holdout(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The scored holdout of every model version, from tables kept in buckets by user.

    For evaluations that run again and again: outcomes and scores are written
    once for each state of their tables, and joining them then moves no rows
    between executors. Columns as in ``join_holdout_scores``, with
    ``model_tag``.
    """
    trial, scores_ = tables.trial(spark, data_dir), tables.arm_scores(spark, data_dir)
    buckets = buckets or bucket_count(trial)
    return holdout_ops.join_holdout_scores(
        in_buckets(trial.select("unit_id", "treatment", "conversion"), "holdout_outcomes", "unit_id", buckets, trial),
        in_buckets(scores_.select("unit_id", "model_tag", "p_treated", "p_control"), "holdout_scores", "unit_id", buckets, scores_),
        model_tag=None,
    )


def rank_by_uplift(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.rank_by_uplift(scored_holdout(spark, data_dir, model_tag))


def uplift_bins(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG, n_bins: int = 5) -> DataFrame:
    return evaluation.uplift_bins(scored_holdout(spark, data_dir, model_tag), n_bins)


def uplift_by_bin(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG, n_bins: int = 5) -> DataFrame:
    return evaluation.uplift_by_bin(scored_holdout(spark, data_dir, model_tag), n_bins)


def cumulative_qini(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.cumulative_qini(scored_holdout(spark, data_dir, model_tag))


def qini_table(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.qini_table(scored_holdout(spark, data_dir, model_tag))


def qini_curve(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.qini_curve(qini_table(spark, data_dir, model_tag))


def qini_coefficient(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.qini_coefficient(qini_table(spark, data_dir, model_tag))


def top_k_audience(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG, pct: int = 10) -> DataFrame:
    return evaluation.top_k_audience(scored_holdout(spark, data_dir, model_tag), pct)


def policy_table(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.policy_table(scored_holdout(spark, data_dir, model_tag))


def capture_share(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.capture_share(scored_holdout(spark, data_dir, model_tag))


def auc_by_arm(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.auc_by_arm(scored_holdout(spark, data_dir, model_tag))


def roc_curve(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    return evaluation.roc_curve(scored_holdout(spark, data_dir, model_tag))


# Decisions on stored scores.

def uplift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.uplift_score(tables.arm_scores(spark, data_dir))


def recommend_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.recommend_treatment(tables.arm_scores(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.segment_users(tables.arm_scores(spark, data_dir))


def score_given_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_given_probabilities(tables.arm_scores(spark, data_dir))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.segment_mix(tables.arm_scores(spark, data_dir))


# Training-set preparation.

def read_trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_source.read_trial_table(spark, table_path(data_dir, "ad_trial"), every_file=True)


def select_features(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    order = prepare.model_feature_order(tables.model_features(spark, data_dir), model_tag)
    return prepare.select_features(tables.trial(spark, data_dir), order)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.validate_features(tables.trial(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.stratified_split(tables.trial(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.balanced_weights(tables.trial(spark, data_dir))


def feature_bins(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    return binning.feature_bins(tables.trial(spark, data_dir), n_bins)


def best_split(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    return binning.best_split(binning.bin_counts(tables.trial(spark, data_dir), n_bins))


# Projection.

def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection.pca_projection(tables.trial(spark, data_dir))


def projection_sample(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    return projection.projection_sample(tables.trial(spark, data_dir), n)


def evaluate_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-version holdout summary of every stored model version."""
    return evaluation.model_version_summary(scored_holdout(spark, data_dir, None))


def build_report_bundle(
    spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG, n: int = 5000, out_dir: str | None = None
) -> DataFrame:
    """Compute the eight report tables, write them as one bundle, and return ``(table_name, n_rows)``.

    The counts are read back from the written files, so they also show that
    the bundle loads.
    """
    from pyspark.sql import functions as F

    from upliftkit.sources import report_store

    trial = tables.trial(spark, data_dir)
    scored = scored_holdout(spark, data_dir, model_tag)
    qini, policy = evaluation.qini_and_policy_tables(scored)
    bundle = {
        "visit_rate": effects.visit_rate(trial),
        "conversion_rate": effects.conversion_rate(trial),
        "conv_given_visit": effects.conversion_given_visit(trial),
        "decile_table": evaluation.uplift_by_bin(scored),
        "qini_table": qini,
        "policy_table": policy,
        "pca_df": projection.projection_sample(trial, n),
        "corr": effects.correlation_matrix(trial),
    }
    folder = out_dir or scratch_path(spark, "report-bundle")
    report_store.write_bundle(bundle, folder)
    stored = report_store.read_bundle(spark, folder)
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def approx_auc_by_arm(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    from upliftkit.operators import approximate

    return approximate.approx_auc_by_arm(scored_holdout(spark, data_dir, model_tag))


def approx_qini_table(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    from upliftkit.operators import approximate

    return approximate.approx_qini_table(scored_holdout(spark, data_dir, model_tag))


def segment_outcomes(spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    """Observed conversion rates and realized uplift of each targeting segment on a model's holdout."""
    return evaluation.segment_outcomes(scored_holdout(spark, data_dir, model_tag))


# Campaigns.

def calibrated_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.calibrated_uplift(tables.trial(spark, data_dir), tables.arm_scores(spark, data_dir))


def compare_model_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.compare_model_decisions(tables.trial(spark, data_dir), tables.arm_scores(spark, data_dir))


def choose_targeting_threshold(
    spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG, cost: float = 0.001
) -> DataFrame:
    return campaigns.choose_targeting_threshold(scored_holdout(spark, data_dir, model_tag), cost)


def qini_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.qini_uncertainty(scored_holdout(spark, data_dir, None))


# Checks and drivers.

def audit_trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.audit_trial_table(tables.trial(spark, data_dir))


def randomization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.randomization_check(tables.trial(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.feature_drift(tables.trial(spark, data_dir), tables.score_requests(spark, data_dir))


def uplift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.uplift_drivers(tables.trial(spark, data_dir))


def principal_components(
    spark: SparkSession, data_dir: str, k: int = 3, standardize: bool = True, out_dir: str | None = None
) -> DataFrame:
    """Loadings and variance shares of the first ``k`` components; every user's place on them is written to ``out_dir``."""
    trial = tables.trial(spark, data_dir)
    comps = projection.fit_components(projection.valid_rows(trial), standardize=standardize)
    projection.pca_projection(trial, k, comps=comps).write.parquet(out_dir or scratch_path(spark, "components"))
    return projection.component_loadings(trial, comps, k)


# Certainty of effects.

def effect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.effect_intervals(tables.trial(spark, data_dir))


def exposure_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.exposure_effect(tables.trial(spark, data_dir))


def adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.adjusted_effect(tables.trial(spark, data_dir))


def uplift_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree.uplift_tree(tables.trial(spark, data_dir))


def policy_test_groups(
    spark: SparkSession, data_dir: str, model_tag: str = DEFAULT_MODEL_TAG, test: str = "policy-1"
) -> DataFrame:
    return campaigns.policy_test_groups(tables.arm_scores(spark, data_dir), model_tag, test)
