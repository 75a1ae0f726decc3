"""Multiclass audits against manual binarization, and profile statistics against brute force."""

import math
import random

import numpy as np
import pytest

from fairgauge import audit, profile
from fairgauge.operators import association, columns


# How often inspectors of two shifts gave parcels each grade (label, score), made up for the test.
GRADES = {"day": {("fragile", "fragile"): 8, ("fragile", "heavy"): 2, ("heavy", "heavy"): 5, ("plain", "heavy"): 1,
                  ("plain", "plain"): 14, (None, "plain"): 1},
          "night": {("fragile", "fragile"): 3, ("heavy", "fragile"): 4, ("plain", "plain"): 6, ("plain", None): 2}}


def test_one_vs_rest_counts_of_each_class(spark):
    rows = [(shift, label, score) for shift, cells in GRADES.items() for (label, score), n in cells.items() for _ in range(n)]
    result = audit(spark.createDataFrame(rows, "shift string, label_value string, score string"), ["shift"])
    assert result.metadata["classes"] == ["fragile", "heavy", "plain"]
    got = {(r["class"], r.attribute_value): (r.tp, r.fp, r.tn, r.fn) for r in result.group_counts.collect()}
    assert got == {("fragile", "day"): (8, 0, 21, 2), ("heavy", "day"): (5, 3, 23, 0), ("plain", "day"): (14, 1, 15, 1),
                   ("fragile", "night"): (3, 4, 8, 0), ("heavy", "night"): (0, 0, 11, 4), ("plain", "night"): (6, 0, 7, 2)}
    assert {r.attribute_name for r in result.fairness_overall.collect()} == {"shift"}


def test_two_text_classes_are_multiclass(spark):
    df = spark.createDataFrame([("a", "yes", "no"), ("b", "no", "no")], "g string, score string, label_value string")
    assert audit(df, ["g"]).metadata["task"] == "multiclass"


def test_cramers_v_bounds(spark):
    df = spark.createDataFrame([("a", "a", "a"), ("a", "a", "b"), ("b", "b", "a"), ("b", "b", "b")],
                               "x string, y string, z string")
    v = {(r.column_a, r.column_b): r.cramers_v
         for r in association.cramers_v(association.pair_counts(df, [], [("x", "y"), ("x", "z")])).collect()}
    assert v[("x", "y")] == 1.0
    assert v[("x", "z")] == 0.0


def test_proxy_alert_names_the_pair(spark):
    plants = ["oak", "elm", "moss", "fern", "reed"]
    rows = [(plants[i % 5], "tree" if i % 5 < 2 else "low", "wet" if i // 5 % 2 else "dry") for i in range(400)]
    alerts = profile(spark.createDataFrame(rows, "plant string, form string, soil string")).alerts.collect()
    assert [(a.column_a, a.column_b) for a in alerts if a.type == "proxy"] == [("plant", "form")]


def test_kinds_by_distinct_count(spark):
    n = 60
    data = [(i % 2, i % 10, i % 11, float(i % 51), f"v{i % 13}", None) for i in range(n)]
    df = spark.createDataFrame(data, "b long, ten long, eleven long, fifty_one double, cat string, empty string")
    cols = {r.column_name: r for r in profile(df).columns.collect()}
    assert cols["b"].kind == "binary" and cols["b"].role_hint == "outcome"
    assert cols["ten"].kind == "categorical" and cols["ten"].categorical_like
    assert cols["eleven"].kind == "numeric" and cols["eleven"].categorical_like
    assert cols["fifty_one"].kind == "numeric" and not cols["fifty_one"].categorical_like
    assert cols["empty"].kind == "binary" and cols["empty"].missing == n and cols["empty"].missing_pct == 100.0


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 1000, 1001):
        values = np.round(rng.lognormal(8, 2, n), 2)
        df = spark.createDataFrame([(float(v),) for v in values], "x double")
        got = columns.numeric_stats(df, ["x"]).first()
        assert got.median == pytest.approx(float(np.median(values)), rel=1e-12)
        assert got.std == pytest.approx(float(np.std(values)), rel=1e-9)


def test_histogram_edges_count_like_the_rule(spark, data_dir):
    li = spark.read.parquet(f"{data_dir}/sf0.01/lineitem.parquet").select("l_discount")
    bins = {r.bin: r["count"] for r in columns.histogram(li, ["l_discount"]).collect()}
    assert len(bins) == 20
    assert sum(bins.values()) == li.count()
    assert {b for b, c in bins.items() if c > 0} == {0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 19}


def test_top_values_remainder(spark):
    data = [(f"v{i % 15}",) for i in range(150)] + [(None,)] * 10
    df = spark.createDataFrame(data, "c string")
    vc, counts = columns.value_counts(df), None
    counts = columns.column_counts(vc, columns.column_info(spark, df))
    top = sorted(columns.top_values(vc, counts).collect(), key=lambda r: r.rank)
    assert len(top) == 13 and top[-1].value == "Otros" and top[-1].is_aggregate
    assert top[-1]["count"] == 30 and top[0].pct == math.floor(1000 / 160 * 100 + 0.5) / 100
