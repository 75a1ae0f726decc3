"""Edge rules of the audit, one small hand-built case each."""

import pytest

from fairgauge import audit
from fairgauge.operators.roles import bind_roles
from fairgauge.plans.audit import audit_binary


def rows(df):
    return {(r["attribute_name"], r["attribute_value"]): r for r in df.collect()}


def make(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_zero_reference_rate_is_null_by_default_and_infinite_on_request(spark):
    # The reference group g has no false positives; group h has some.
    data = [("g", 0.0, 0)] * 30 + [("g", 1.0, 1)] * 10 + [("h", 1.0, 0)] * 5 + [("h", 0.0, 0)] * 5
    df = make(spark, data, "a string, score double, label_value long")
    by_default = rows(audit(df, ["a"]).bias_metrics)
    assert by_default[("a", "h")].fpr_disparity is None
    assert by_default[("a", "h")].fpr_parity == "Fair"
    inf = rows(audit(df, ["a"], zero_reference="inf").bias_metrics)
    assert inf[("a", "h")].fpr_disparity == float("inf")
    assert inf[("a", "h")].fairness_conclusion == "Unfair"


def test_null_scores_and_labels_fall_in_no_cell_but_count_in_total(spark):
    data = [("x", 1.0, 1), ("x", None, 1), ("x", float("nan"), 0), ("y", 1.0, None), (None, 0.0, 0)]
    df = make(spark, data, "a string, score double, label_value long")
    got = rows(audit_binary(bind_roles(df, ["a"]), ["a"]).group_counts)
    assert got[("a", "x")].group_size == 1
    assert got[("a", "y")].group_size == 0
    assert got[("a", "x")].total_entities == 5
    assert ("a", None) not in got


def test_ties_break_on_natural_order_of_numbers(spark):
    data = [(10, 1.0, 1)] * 5 + [(2, 0.0, 0)] * 5
    df = make(spark, data, "a long, score double, label_value long")
    bias = audit(df, ["a"]).bias_metrics.collect()
    assert {r.fpr_ref_group_value for r in bias} == {"2"}


def test_custom_reference_compared_as_text(spark):
    data = [(1, 1.0, 0)] * 5 + [(1, 0.0, 0)] * 5 + [(2, 1.0, 0)] * 20 + [(2, 0.0, 0)] * 10
    df = make(spark, data, "a long, score double, label_value long")
    bias = rows(audit(df, ["a"], ref_method="custom", ref_groups={"a": "1"}).bias_metrics)
    assert bias[("a", "2")].fpr_ref_group_value == "1"
    assert bias[("a", "2")].fpr_disparity == pytest.approx((20 / 30) / 0.5)
    with pytest.raises(ValueError):
        audit(df, ["a"], ref_method="custom", ref_groups={"a": "7"}).bias_metrics.collect()


def test_zero_margin_gives_null_significance(spark):
    data = [("g", 1.0, 1)] * 10 + [("h", 1.0, 1)] * 3 + [("h", 0.0, 1)] * 2
    df = make(spark, data, "a string, score double, label_value long")
    assert rows(audit(df, ["a"]).bias_metrics)[("a", "h")].fpr_significance is None


def test_band_uses_unrounded_ratio(spark):
    # fpr 2/25 against a reference of 1/10 is 0.7999999999999999, outside [0.8, 1.25].
    data = ([("ref", 1.0, 0)] * 10 + [("ref", 0.0, 0)] * 90 + [("g", 1.0, 0)] * 2 + [("g", 0.0, 0)] * 23)
    df = make(spark, data, "a string, score double, label_value long")
    g = rows(audit(df, ["a"]).bias_metrics)[("a", "g")]
    assert g.fpr_disparity == (2 / 25) / (1 / 10)
    assert g.fpr_parity == "Unfair"
    exact = [("ref", 1.0, 0)] * 10 + [("ref", 0.0, 0)] * 40 + [("g", 1.0, 0)] * 4 + [("g", 0.0, 0)] * 21
    g2 = rows(audit(make(spark, exact, "a string, score double, label_value long"), ["a"]).bias_metrics)[("a", "g")]
    assert g2.fpr_disparity == pytest.approx(0.8)


def test_protected_named_like_a_role_is_refused_and_odd_names_work(spark):
    df = make(spark, [("a", 1.0, 1)], "`score x` string, score double, label_value long")
    with pytest.raises(ValueError):
        bind_roles(df.withColumnRenamed("score x", "label_value2").withColumn("label_value", df.label_value),
                   ["score"])
    dotted = make(spark, [("a", 1.0, 1), ("b", 0.0, 0)], "`race.v 2` string, score double, label_value long")
    assert len(audit(dotted, ["race.v 2"]).bias_metrics.collect()) == 2


def test_unknown_method_and_low_tolerance_refused(spark):
    df = make(spark, [("a", 1.0, 1)], "a string, score double, label_value long")
    with pytest.raises(ValueError):
        audit(df, ["a"], ref_method="mayoria")
    with pytest.raises(ValueError):
        audit(df, ["a"], fairness_threshold=0.8)


def test_groups_below_the_minimum_size_do_not_decide(spark):
    even = [(1.0, 1)] * 24 + [(1.0, 0)] * 6 + [(0.0, 0)] * 24 + [(0.0, 1)] * 6
    data = [(depot, *row) for depot in ("east", "west") for row in even] + [("port", 1.0, 0)] * 7 + [("port", 0.0, 0)]
    df = make(spark, data, "depot string, score double, label_value long")
    verdict = lambda size: audit(df, ["depot"], min_group_size=size).fairness_summary.first().fairness_conclusion
    assert (verdict(9), verdict(8)) == ("Fair", "Unfair")


def test_recalculation_is_idempotent_and_monotone(spark):
    from fairgauge.operators.verdicts import recalculate_fairness
    data = [("a", 1.0, 0)] * 30 + [("a", 0.0, 0)] * 70 + [("b", 1.0, 0)] * 45 + [("b", 0.0, 0)] * 55
    bias = audit(make(spark, data, "g string, score double, label_value long"), ["g"]).bias_metrics
    once = recalculate_fairness(bias, [], 1.5, 50)["bias_metrics"]
    twice = recalculate_fairness(once, [], 1.5, 50)["bias_metrics"]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    strict = recalculate_fairness(bias, [], 1.1, 50)["fairness_summary"].first().fairness_conclusion
    loose = recalculate_fairness(bias, [], 2.0, 50)["fairness_summary"].first().fairness_conclusion
    assert (strict, loose) == ("Unfair", "Fair")
