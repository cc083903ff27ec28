"""Each query against its reference SQL on the sf0.01 and irregular ("odd") tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from upliftkit.operators import binning, campaigns, checks, effects, evaluation, holdout, inference, prepare, profile, scores
from upliftkit.plans import analysis, ingest
from upliftkit.sources import csv_export

CASES = {
    "visit_rate": (analysis.visit_rate, effects.VISIT_RATE_SQL),
    "conversion_rate": (analysis.conversion_rate, effects.CONVERSION_RATE_SQL),
    "conversion_given_visit": (analysis.conversion_given_visit, effects.CONVERSION_GIVEN_VISIT_SQL),
    "funnel_table": (analysis.funnel_table, effects.FUNNEL_TABLE_SQL),
    "average_treatment_effect": (analysis.average_treatment_effect, effects.AVERAGE_TREATMENT_EFFECT_SQL),
    "relative_lift": (analysis.relative_lift, effects.RELATIVE_LIFT_SQL),
    "users_per_extra_conversion": (analysis.users_per_extra_conversion, effects.USERS_PER_EXTRA_CONVERSION_SQL),
    "correlation_matrix": (analysis.correlation_matrix, effects.CORRELATION_MATRIX_SQL),
    "dataset_shape": (analysis.dataset_shape, profile.DATASET_SHAPE_SQL),
    "arm_distribution": (analysis.arm_distribution, profile.ARM_DISTRIBUTION_SQL),
    "outcome_prevalence": (analysis.outcome_prevalence, profile.OUTCOME_PREVALENCE_SQL),
    "missing_values": (analysis.missing_values, profile.MISSING_VALUES_SQL),
    "exact_duplicates": (analysis.exact_duplicates, profile.EXACT_DUPLICATES_SQL),
    "feature_duplicates": (analysis.feature_duplicates, profile.FEATURE_DUPLICATES_SQL),
    "join_holdout_scores": (analysis.join_holdout_scores, holdout.JOIN_HOLDOUT_SCORES_SQL),
    "bucketed_holdout": (analysis.bucketed_holdout, holdout.BUCKETED_HOLDOUT_SQL),
    "rank_by_uplift": (analysis.rank_by_uplift, evaluation.RANK_BY_UPLIFT_SQL),
    "uplift_bins": (analysis.uplift_bins, evaluation.UPLIFT_BINS_SQL),
    "uplift_by_bin": (analysis.uplift_by_bin, evaluation.UPLIFT_BY_BIN_SQL),
    "cumulative_qini": (analysis.cumulative_qini, evaluation.CUMULATIVE_QINI_SQL),
    "qini_table": (analysis.qini_table, evaluation.QINI_TABLE_SQL),
    "qini_curve": (analysis.qini_curve, evaluation.QINI_CURVE_SQL),
    "qini_coefficient": (analysis.qini_coefficient, evaluation.QINI_COEFFICIENT_SQL),
    "top_k_audience": (analysis.top_k_audience, evaluation.TOP_K_AUDIENCE_SQL),
    "policy_table": (analysis.policy_table, evaluation.POLICY_TABLE_SQL),
    "capture_share": (analysis.capture_share, evaluation.CAPTURE_SHARE_SQL),
    "auc_by_arm": (analysis.auc_by_arm, evaluation.AUC_BY_ARM_SQL),
    "roc_curve": (analysis.roc_curve, evaluation.ROC_CURVE_SQL),
    "segment_outcomes": (analysis.segment_outcomes, evaluation.SEGMENT_OUTCOMES_SQL),
    "calibrated_uplift": (analysis.calibrated_uplift, campaigns.CALIBRATED_UPLIFT_SQL),
    "compare_model_decisions": (analysis.compare_model_decisions, campaigns.COMPARE_MODEL_DECISIONS_SQL),
    "choose_targeting_threshold": (analysis.choose_targeting_threshold, campaigns.CHOOSE_TARGETING_THRESHOLD_SQL),
    "qini_uncertainty": (analysis.qini_uncertainty, campaigns.QINI_UNCERTAINTY_SQL),
    "audit_trial_table": (analysis.audit_trial_table, checks.AUDIT_TRIAL_TABLE_SQL),
    "randomization_check": (analysis.randomization_check, checks.RANDOMIZATION_CHECK_SQL),
    "exposure_effect": (analysis.exposure_effect, inference.EXPOSURE_EFFECT_SQL),
    "uplift_drivers": (analysis.uplift_drivers, checks.UPLIFT_DRIVERS_SQL),
    "uplift_score": (analysis.uplift_score, scores.UPLIFT_SCORE_SQL),
    "recommend_treatment": (analysis.recommend_treatment, scores.RECOMMEND_TREATMENT_SQL),
    "segment_users": (analysis.segment_users, scores.SEGMENT_USERS_SQL),
    "score_given_probabilities": (analysis.score_given_probabilities, scores.SCORE_GIVEN_PROBABILITIES_SQL),
    "segment_mix": (analysis.segment_mix, scores.SEGMENT_MIX_SQL),
    "select_features": (analysis.select_features, prepare.SELECT_FEATURES_SQL),
    "validate_features": (analysis.validate_features, prepare.VALIDATE_FEATURES_SQL),
    "balanced_weights": (analysis.balanced_weights, prepare.BALANCED_WEIGHTS_SQL),
    "feature_bins": (analysis.feature_bins, binning.FEATURE_BINS_SQL),
    "best_split": (analysis.best_split, binning.BEST_SPLIT_SQL),
    "ingest_trial_csv": (ingest.ingest_trial_csv, csv_export.INGEST_TRIAL_CSV_SQL),
    "csv_load_summary": (ingest.csv_load_summary, csv_export.CSV_LOAD_SUMMARY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)
