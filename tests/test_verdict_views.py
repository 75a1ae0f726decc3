"""Views over one small audit, with values worked out by hand.

Group a, the reference, has the rates fpr = fnr = fdr = for = 0.2. Group b has fpr 12/30, fnr 5/30,
fdr 12/37 and for 5/23. Group c is without errors but has only ten rows.
"""

import pytest

from fairgauge import audit
from fairgauge.operators import reports
from fairgauge.operators.association import crosstabs, pair_counts
from fairgauge.plans.exports import translate
from fairgauge.sources.records import read_records, write_records

CELLS = {"a": (40, 10, 40, 10), "b": (25, 12, 18, 5), "c": (5, 0, 5, 0)}


@pytest.fixture(scope="module")
def result(spark):
    data = [(g, float(score), label) for g, cells in CELLS.items()
            for (score, label), n in zip([(1, 1), (1, 0), (0, 0), (0, 1)], cells) for _ in range(n)]
    return audit(spark.createDataFrame(data, "g string, score double, label_value long"), ["g"])


def by_group(df):
    return {r.attribute_value: r for r in df.collect()}


def test_composite_parities(result):
    got = by_group(reports.composite_parities(result.bias_metrics, []))
    assert tuple(got["a"])[2:] == (True,) * 5
    # Of b's disparities fpr (2.0), fdr (1.62) and ppr (0.74) lie outside 0.8 to 1.25.
    assert tuple(got["b"])[2:] == (False, True, False, False, False)


def test_conclusions_follow_the_chosen_metrics_and_leave_out_small_groups(result):
    misses = by_group(reports.conclusion_on_metrics(result.bias_metrics, [], ["fnr", "for"]))
    assert (misses["b"].group_conclusion, misses["b"].attribute_conclusion) == ("Fair", "Fair")
    alarms = by_group(reports.conclusion_on_metrics(result.bias_metrics, [], ["fpr"]))
    assert (alarms["b"].group_conclusion, alarms["a"].attribute_conclusion) == ("Unfair", "Unfair")


def test_explanation_names_the_worst_metric(result):
    got = by_group(reports.explain_verdict(result.bias_metrics, []))
    assert set(got) == {"b", "c"}
    assert (got["b"].role, got["b"].worst_metric, got["b"].worst_disparity) == ("cause", "fpr", pytest.approx(2.0))
    assert (got["c"].role, got["c"].worst_metric) == ("excluded_small", None)


def test_smallest_fair_tolerance(result):
    row, = reports.fair_tolerance_threshold(result.bias_metrics, []).collect()
    assert (row.min_tolerance, row.worst_value, row.worst_metric) == (pytest.approx(2.0), "b", "fpr")


def test_capped_disparities(result):
    got = by_group(reports.capped_disparity(result.bias_metrics, []))
    assert {g: (r.capped, r.label) for g, r in got.items()} == {
        "a": (1.0, "1.00"), "b": (pytest.approx(2.0), "2.00"), "c": (0.1, "0.10")}


def test_chart_tables(result):
    metric = by_group(reports.metric_chart_table(result.group_metrics_for_plotting, []))
    assert [metric[g].size_scaled for g in "abc"] == [1.0, pytest.approx(50 / 90), 0.0]
    assert metric["b"].label == "b (Num: 60), 0.40"
    assert reports.metric_chart_table(result.group_metrics_for_plotting, [], "unknown").count() == 0
    tiles = by_group(reports.disparity_chart_table(result.bias_metrics, []))
    assert [(tiles[g].tile_rank, tiles[g].is_reference) for g in "abc"] == [(1, True), (2, False), (3, False)]
    assert tiles["c"].area_share == pytest.approx(10 / 170)


def test_saved_results_give_the_same_charts_and_tolerances(spark, result, tmp_path):
    table = result.bias_metrics
    paths = write_records({"bias_metrics": table.drop("_value_num")}, str(tmp_path / "saved"))
    back = read_records(spark, paths["bias_metrics"], table.drop("_value_num").schema)
    for view in (reports.disparity_chart_table, reports.fair_tolerance_threshold):
        assert sorted(view(back, []).collect()) == sorted(view(table, []).collect())


def test_every_result_column_has_a_display_name_of_its_own(result):
    table = result.bias_metrics.drop("_value_num")
    shown = translate(table)
    assert len(set(shown.columns)) == len(table.columns) and not set(shown.columns) & set(table.columns)
    assert {"Disparidad: falsas alarmas", "Paridad: falsas alarmas"} <= set(shown.columns)
    assert translate(table.withColumnRenamed("fpr", "own")).columns.count("own") == 1


def test_crosstabs_fill_empty_cells(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "p"), ("y", "q"), ("y", None)], "a string, b string")
    ranked = spark.createDataFrame([("a", "y", 1), ("a", "x", 2), ("b", "p", 1), ("b", "q", 2)],
                                   "column_name string, value string, rank int")
    got = {tuple(r)[:4]: r["count"] for r in crosstabs(spark, pair_counts(df, ["a", "b"]), ranked, ["a", "b"]).collect()}
    one_way = {("x", "p"): 2, ("x", "q"): 0, ("y", "p"): 0, ("y", "q"): 1}
    assert got == {("a", "b", *k): n for k, n in one_way.items()} | {("b", "a", *k[::-1]): n for k, n in one_way.items()}
