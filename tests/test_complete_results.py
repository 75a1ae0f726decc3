"""What an audit returns besides its verdicts: values, distributions, charts, rejected models, tasks."""

import pytest

from fairgauge import audit
from fairgauge.operators.roles import bind_roles
from fairgauge.plans.audit import audit_binary
from fairgauge.plans.dispatch import audit_models


def binary_rows(model):
    """Group a: 6 true and 4 false positives of 20 rows; group b: 2 and 1 of 10; all others are true negatives."""
    cells = {"a": [(1, 1)] * 6 + [(1, 0)] * 4 + [(0, 0)] * 10, "b": [(1, 1)] * 2 + [(1, 0)] + [(0, 0)] * 7}
    return [(model, g, str(s), str(l)) for g, pairs in cells.items() for s, l in pairs]


SCHEMA = "model_id long, g string, score string, label_value string"


def test_values_distributions_and_charts_of_a_binary_audit(spark):
    result = audit(spark.createDataFrame(binary_rows(1), SCHEMA), ["g"])
    assert {tuple(r) for r in result.attribute_values.collect()} == {("g", "a", 20), ("g", "b", 10)}
    assert {tuple(r)[1:] for r in result.outcome_distribution.collect()} == {
        ("a", "predicted", "1", 10), ("a", "predicted", "0", 10), ("a", "actual", "1", 6), ("a", "actual", "0", 14),
        ("b", "predicted", "1", 3), ("b", "predicted", "0", 7), ("b", "actual", "1", 2), ("b", "actual", "0", 8)}
    assert {(r.attribute_value, r.size_scaled, r.label) for r in result.metric_chart("fpr").collect()} == {
        ("a", 1.0, "a (Num: 20), 0.29"), ("b", 0.0, "b (Num: 10), 0.13")}
    assert [(r.attribute_value, r.is_reference) for r in result.disparity_chart("fpr").orderBy("tile_rank").collect()] == [
        ("a", True), ("b", False)]


def test_distribution_of_a_multiclass_audit(spark):
    rows = [(1, "a", "x", "x"), (1, "a", "y", "x"), (1, "b", "z", "z")]
    result = audit(spark.createDataFrame(rows, SCHEMA), ["g"])
    assert {tuple(r) for r in result.attribute_values.collect()} == {("g", "a", 2), ("g", "b", 1)}
    assert {tuple(r)[1:] for r in result.outcome_distribution.collect()} == {
        ("a", "predicted", "x", 1), ("a", "predicted", "y", 1), ("a", "actual", "x", 2),
        ("b", "predicted", "z", 1), ("b", "actual", "z", 1)}


def test_rejected_models_are_named_with_their_offending_values(spark):
    df = spark.createDataFrame(binary_rows(1) + [(2, "a", "0.7", "1"), (2, "a", "0.2", "1"), (2, "b", "1", "0")], SCHEMA)
    result = audit_binary(bind_roles(df, ["g"], keep=["model_id"]), ["g"], ["model_id"])
    assert [tuple(r) for r in result.rejected.collect()] == [(2, "score", 2, [0.2, 0.7])]
    assert {r.model_id for r in result.bias_metrics.collect()} == {1}


def test_each_model_goes_through_the_audit_of_its_task(spark):
    many = [(3, "a", f"c{i}", f"c{i}") for i in range(9)]
    some = [(2, g, s, l) for g, s, l in [("a", "x", "x"), ("a", "y", "y"), ("b", "x", "y"), ("b", "z", "z")]]
    made = audit_models(spark.createDataFrame(binary_rows(1) + some + many + [(4, "a", None, None)], SCHEMA), ["g"],
                        max_classes=8, min_group_size=1)
    tasks = {r.model_id: (r.task, r.classes, r.n_classes, r.status) for r in made.tasks.collect()}
    assert tasks == {1: ("binary", ["0", "1"], 2, "ok"), 2: ("multiclass", ["x", "y", "z"], 3, "ok"),
                     3: ("multiclass", None, 9, "too_many_classes"), 4: ("binary", [], 0, "ok")}
    rates = {r.attribute_value: r.fpr for r in made.report.binary.bias_metrics.where("model_id = 1").collect()}
    assert rates == {"a": pytest.approx(4 / 14), "b": pytest.approx(1 / 8)}
    assert {r.model_id for r in made.report.multiclass.fairness_overall.collect()} == {2}
    assert {r.model_id for r in made.report.fpr_chart.collect()} >= {1, 2}
    assert 3 not in {r.model_id for r in made.report.outcome_distribution.collect()}


def test_unknown_reference_method_is_refused_before_reading(spark):
    with pytest.raises(ValueError, match="unknown reference method"):
        audit_models(spark.createDataFrame([], SCHEMA), ["g"], ref_method="largest")
