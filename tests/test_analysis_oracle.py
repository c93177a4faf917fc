"""Profiling, question, evaluation and triage jobs against their reference SQL."""

import pytest

from compare import assert_same, duck
from panelwise.plans import analysis, analysis_sql as q, evaluation, triage

CASES = [
    (analysis.null_profile, q.NULL_PROFILE_SQL),
    (analysis.key_audit, q.KEY_AUDIT_SQL),
    (analysis.dataset_overview, q.DATASET_OVERVIEW_SQL),
    (analysis.phase_decomposition, q.PHASE_DECOMPOSITION_SQL),
    (analysis.quality_by_period, q.QUALITY_BY_PERIOD_SQL),
    (analysis.cardinality_reduction, q.CARDINALITY_REDUCTION_SQL),
    (analysis.top_values, q.TOP_VALUES_SQL),
    (analysis.values_by_period, q.VALUES_BY_PERIOD_SQL),
    (analysis.presence_crosstab, q.PRESENCE_CROSSTAB_SQL),
    (analysis.mapping_audit, q.MAPPING_AUDIT_SQL),
    (analysis.label_coverage, q.LABEL_COVERAGE_SQL),
    (analysis.class_balance, q.CLASS_BALANCE_SQL),
    (analysis.label_rate, q.LABEL_RATE_SQL),
    (analysis.quantile_buckets, q.QUANTILE_BUCKETS_SQL),
    (analysis.quantile_buckets_multi, q.QUANTILE_BUCKETS_MULTI_SQL),
    (analysis.band_distribution, q.BAND_DISTRIBUTION_SQL),
    (analysis.dominant_band, q.DOMINANT_BAND_SQL),
    (analysis.phase_year_matrix, q.PHASE_YEAR_MATRIX_SQL),
    (analysis.min_volume_phases, q.MIN_VOLUME_PHASES_SQL),
    (analysis.comparable_phases, q.COMPARABLE_PHASES_SQL),
    (analysis.period_trend, q.PERIOD_TREND_SQL),
    (analysis.indicator_correlations, q.INDICATOR_CORRELATIONS_SQL),
    (analysis.engagement_linear_fit, q.ENGAGEMENT_LINEAR_FIT_SQL),
    (analysis.self_assessment_quartiles, q.SELF_ASSESSMENT_QUARTILES_SQL),
    (analysis.self_assessment_quartiles_long, q.SELF_ASSESSMENT_QUARTILES_LONG_SQL),
    (analysis.psychosocial_quartile_outcomes, q.PSYCHOSOCIAL_QUARTILE_OUTCOMES_SQL),
    (analysis.band_profile, q.BAND_PROFILE_SQL),
    (analysis.band_box_stats, q.BAND_BOX_STATS_SQL),
    (analysis.profile_combinations, q.PROFILE_COMBINATIONS_SQL),
    (analysis.class_contrast, q.CLASS_CONTRAST_SQL),
    (analysis.tier_trajectory, q.TIER_TRAJECTORY_SQL),
    (analysis.risk_segments, q.RISK_SEGMENTS_SQL),
    (evaluation.binary_metrics, q.BINARY_METRICS_SQL),
    (evaluation.roc_auc, q.ROC_AUC_SQL),
    (evaluation.average_precision, q.AVERAGE_PRECISION_SQL),
    (evaluation.confusion_matrix, q.CONFUSION_MATRIX_SQL),
    (evaluation.class_report, q.CLASS_REPORT_SQL),
    (evaluation.roc_curve, q.ROC_CURVE_SQL),
    (evaluation.pr_curve, q.PR_CURVE_SQL),
    (evaluation.threshold_sweep, q.THRESHOLD_SWEEP_SQL),
    (evaluation.select_threshold, q.SELECT_THRESHOLD_SQL),
    (triage.score_summary, q.SCORE_SUMMARY_SQL),
    (triage.risk_tiers, q.RISK_TIERS_SQL),
    (triage.period_kpis, q.PERIOD_KPIS_SQL),
    (triage.entity_snapshot, q.ENTITY_SNAPSHOT_SQL),
    (triage.priority_list, q.PRIORITY_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    got = job(spark, base).toPandas()
    want = duck(base, sql)
    assert list(want.columns) == list(got.columns)
    assert_same(got, want, list(got.columns))
