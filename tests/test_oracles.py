"""Each query against the DuckDB SQL that states what it returns, over the sf0.01 tables."""

import pytest

from fairgauge.plans import (
    cases, cases_sql, classes, classes_sql, loans, loans_sql, monitoring, outcomes, outcomes_sql,
)
from tests.oracle import differences, duck

PAIRS = {
    "confusion_counts": (cases.confusion_counts, cases_sql.CONFUSION_COUNTS_SQL),
    "group_counts": (cases.group_counts, cases_sql.GROUP_COUNTS_SQL),
    "group_metrics": (cases.group_metrics, cases_sql.GROUP_METRICS_SQL),
    "predicted_positive_share": (cases.predicted_positive_share, cases_sql.PREDICTED_POSITIVE_SHARE_SQL),
    "audit_binary_models": (cases.audit_binary_models, cases_sql.AUDIT_BINARY_MODELS_SQL),
    "reference_majority": (cases.reference_majority, cases_sql.REFERENCE_MAJORITY_SQL),
    "reference_minority": (cases.reference_minority, cases_sql.REFERENCE_MINORITY_SQL),
    "reference_best_metric": (cases.reference_best_metric, cases_sql.REFERENCE_BEST_METRIC_SQL),
    "disparity_majority": (cases.disparity_majority, cases_sql.DISPARITY_MAJORITY_SQL),
    "disparity_significance": (cases.disparity_significance, cases_sql.DISPARITY_SIGNIFICANCE_SQL),
    "group_verdicts": (cases.group_verdicts, cases_sql.GROUP_VERDICTS_SQL),
    "reliable_groups": (cases.reliable_groups, cases_sql.RELIABLE_GROUPS_SQL),
    "fairness_by_attribute": (cases.fairness_by_attribute, cases_sql.FAIRNESS_BY_ATTRIBUTE_SQL),
    "fairness_summary": (cases.fairness_summary, cases_sql.FAIRNESS_SUMMARY_SQL),
    "model_fairness": (cases.model_fairness, cases_sql.MODEL_FAIRNESS_SQL),
    "tolerance_sweep": (cases.tolerance_sweep, cases_sql.TOLERANCE_SWEEP_SQL),
    "bind_roles": (cases.bind_roles, cases_sql.BIND_ROLES_SQL),
    "attribute_values": (cases.attribute_values, cases_sql.ATTRIBUTE_VALUES_SQL),
    "outcome_distribution": (cases.outcome_distribution, cases_sql.OUTCOME_DISTRIBUTION_SQL),
    "small_intersections": (cases.small_intersections, cases_sql.SMALL_INTERSECTIONS_SQL),
    "validate_binary": (cases.validate_binary, cases_sql.VALIDATE_BINARY_SQL),
    "multiclass_group_metrics": (classes.multiclass_group_metrics, classes_sql.MULTICLASS_GROUP_METRICS_SQL),
    "audit_multiclass_models": (classes.audit_multiclass_models, classes_sql.AUDIT_MULTICLASS_MODELS_SQL),
    "fairness_overall": (classes.fairness_overall, classes_sql.FAIRNESS_OVERALL_SQL),
    "binarize_one_vs_rest": (classes.binarize_one_vs_rest, classes_sql.BINARIZE_ONE_VS_REST_SQL),
    "recalculate_multiclass_fairness": (classes.recalculate_multiclass_fairness,
                                        classes_sql.RECALCULATE_MULTICLASS_FAIRNESS_SQL),
    "profile_loan_applications": (loans.profile_loan_applications, loans_sql.PROFILE_LOAN_APPLICATIONS_SQL),
    "dataset_summary": (loans.dataset_summary, loans_sql.DATASET_SUMMARY_SQL),
    "top_values": (loans.top_values, loans_sql.TOP_VALUES_SQL),
    "alert_missing": (loans.alert_missing, loans_sql.ALERT_MISSING_SQL),
    "alert_constant": (loans.alert_constant, loans_sql.ALERT_CONSTANT_SQL),
    "alert_high_cardinality": (loans.alert_high_cardinality, loans_sql.ALERT_HIGH_CARDINALITY_SQL),
    "alert_imbalance": (loans.alert_imbalance, loans_sql.ALERT_IMBALANCE_SQL),
    "alert_small_group": (loans.alert_small_group, loans_sql.ALERT_SMALL_GROUP_SQL),
    "small_group_all_values": (loans.small_group_all_values, loans_sql.SMALL_GROUP_ALL_VALUES_SQL),
    "numeric_stats": (loans.numeric_stats, loans_sql.NUMERIC_STATS_SQL),
    "histogram": (loans.histogram, loans_sql.HISTOGRAM_SQL),
    "cramers_v": (loans.cramers_v, loans_sql.CRAMERS_V_SQL),
    "outcome_share_by_group": (loans.outcome_share_by_group, loans_sql.OUTCOME_SHARE_BY_GROUP_SQL),
    "merge_late_outcomes": (outcomes.merge_late_outcomes, outcomes_sql.MERGE_LATE_OUTCOMES_SQL),
    "audit_latest_score_per_case": (outcomes.audit_latest_score_per_case,
                                    outcomes_sql.AUDIT_LATEST_SCORE_PER_CASE_SQL),
    "audit_with_late_outcomes": (outcomes.audit_with_late_outcomes, outcomes_sql.AUDIT_WITH_LATE_OUTCOMES_SQL),
    "late_load_impact": (monitoring.late_load_impact, outcomes_sql.LATE_LOAD_IMPACT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, name, scale):
    import os
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    fn, sql = PAIRS[name]
    got = fn(spark, folder).toPandas()
    want = duck(folder, sql)
    assert differences(got, want) == []
