"""Golden audit values on an input rebuilt from published confusion counts.

Each (score, label) cell holds as many rows as the counts say, and within a
cell each attribute's values are dealt out by their counts, so every per-attribute
count, rate and disparity is exact.
"""

import pandas as pd
import pytest

from fairgauge import audit
from fairgauge.functions.rates import chi2_critical

# (attribute, value) -> (tp, fp, tn, fn) of the published binary audit.
COUNTS = {
    ("race", "African-American"): (1369, 805, 990, 532),
    ("race", "Asian"): (6, 2, 21, 3),
    ("race", "Caucasian"): (505, 349, 1139, 461),
    ("race", "Hispanic"): (103, 87, 318, 129),
    ("race", "Native American"): (9, 3, 5, 1),
    ("race", "Other"): (43, 36, 208, 90),
    ("sex", "Female"): (303, 288, 609, 195),
    ("sex", "Male"): (1732, 994, 2072, 1021),
    ("age_cat", "25 - 45"): (1183, 741, 1479, 706),
    ("age_cat", "Greater than 45"): (213, 181, 897, 285),
    ("age_cat", "Less than 25"): (639, 360, 305, 225),
}
CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}


def rebuilt_rows() -> pd.DataFrame:
    cols = {"race": [], "sex": [], "age_cat": [], "score": [], "label_value": []}
    for i, (cell, (s, lab)) in enumerate(CELLS.items()):
        per_attr = {}
        for attr in ("race", "sex", "age_cat"):
            values = []
            for (a, v), counts in COUNTS.items():
                if a == attr:
                    values += [v] * counts[i]
            per_attr[attr] = values
        n = len(per_attr["race"])
        assert n == len(per_attr["sex"]) == len(per_attr["age_cat"])
        for attr, values in per_attr.items():
            cols[attr] += values
        cols["score"] += [float(s)] * n
        cols["label_value"] += [lab] * n
    return pd.DataFrame(cols)


@pytest.fixture(scope="module")
def compas(spark):
    return spark.createDataFrame(rebuilt_rows())


def rows_by_group(df):
    return {(r["attribute_name"], r["attribute_value"]): r for r in df.collect()}


def test_counts_match(compas):
    got = rows_by_group(audit(compas, ["race", "sex", "age_cat"]).group_counts)
    assert len(got) == 11
    for key, (tp, fp, tn, fn) in COUNTS.items():
        r = got[key]
        assert (r.tp, r.fp, r.tn, r.fn) == (tp, fp, tn, fn)
        assert r.group_size == tp + fp + tn + fn
        assert r.total_entities == 7214


def test_golden_rates_and_disparities(compas):
    attrs = ["race", "sex", "age_cat"]
    metrics = rows_by_group(audit(compas, attrs).group_metrics)
    assert metrics[("race", "African-American")].fpr == pytest.approx(0.4484679666, abs=1e-9)
    majority = rows_by_group(audit(compas, attrs).bias_metrics)
    assert majority[("race", "Caucasian")].fpr_disparity == pytest.approx(0.5229872103, abs=1e-9)
    assert majority[("race", "African-American")].fpr_disparity == 1.0
    custom = rows_by_group(audit(compas, attrs, ref_method="custom",
                                 ref_groups={"race": "Caucasian", "sex": "Male", "age_cat": "25 - 45"}).bias_metrics)
    assert custom[("race", "African-American")].fpr_disparity == pytest.approx(1.9120926483, abs=1e-9)
    minimum = rows_by_group(audit(compas, attrs, ref_method="best_performance").bias_metrics)
    assert minimum[("race", "African-American")].fpr_disparity == pytest.approx(5.1573816156, abs=1e-9)


def test_rate_identities(compas):
    for r in audit(compas, ["race", "sex", "age_cat"]).group_metrics.collect():
        assert r.tpr + r.fnr == pytest.approx(1.0)
        assert r.tnr + r.fpr == pytest.approx(1.0)
        assert r.precision + r.fdr == pytest.approx(1.0)
        assert r.npv + getattr(r, "for") == pytest.approx(1.0)


@pytest.mark.parametrize("tau, unfair", [
    (1.25, {"race": {"Caucasian", "Hispanic", "Other"}, "sex": {"Female"},
            "age_cat": {"Greater than 45", "Less than 25"}}),
    (1.5, {"race": {"Caucasian", "Hispanic", "Other"}, "sex": set(), "age_cat": {"Greater than 45", "Less than 25"}}),
    (2.0, {"race": {"Hispanic", "Other"}, "sex": set(), "age_cat": set()}),
    (3.0, {"race": {"Other"}, "sex": set(), "age_cat": set()}),
    (3.1, {"race": set(), "sex": set(), "age_cat": set()}),
])
def test_verdicts_under_tolerance(compas, tau, unfair):
    result = audit(compas, ["race", "sex", "age_cat"], fairness_threshold=tau)
    bias = result.bias_metrics.collect()
    got = {a: {r.attribute_value for r in bias if r.attribute_name == a and r.fairness_conclusion == "Unfair"
               and not r.insufficient_sample} for a in unfair}
    assert got == unfair
    summary = {r.attribute_name: r.fairness_conclusion for r in result.fairness_summary.collect()}
    assert summary == {a: ("Unfair" if v else "Fair") for a, v in unfair.items()}


def test_significance(compas):
    from fairgauge.functions.rates import yates_chi2
    from pyspark.sql import functions as F
    assert chi2_critical(0.05) == pytest.approx(3.841458820694, abs=1e-9)
    rows = rows_by_group(audit(compas, ["race", "sex", "age_cat"]).bias_metrics)
    assert rows[("race", "Asian")].fpr_significance is True
    assert rows[("race", "Caucasian")].fpr_significance is True
    assert rows[("race", "Native American")].fpr_significance is False
    assert rows[("sex", "Female")].fpr_significance is False
    spark = compas.sparkSession
    chi = spark.createDataFrame([(2, 21, 805, 990)], "a long, b long, c long, d long") \
        .select(yates_chi2("a", "b", "c", "d").alias("x")).first().x
    assert chi == pytest.approx(10.6029, abs=1e-4)
    del F


def test_evenness(spark, compas):
    from fairgauge import profile
    cols = {r.column_name: r.evenness for r in profile(compas, ["race", "sex", "age_cat"]).columns.collect()}
    assert cols == {"race": 0.623, "sex": 0.708, "age_cat": 0.894}
