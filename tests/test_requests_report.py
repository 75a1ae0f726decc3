"""Audit requests with their own columns, and the report over all models. All rows are made up."""

import pytest

from fairgauge.plans import cases, classes, report, requests

REQUEST = ("request_id long, model_id long, protected array<string>, score_col string, label_col string, ref_method string, "
           "ref_groups array<struct<attribute string, value string>>, fairness_threshold double, min_group_size long")


def cases_of(spark):
    """Model 1, all truly negative: of 100 rows each, A has 20 positives, B 30 and C 10 by ``score``; 50 each by ``other``."""
    rows = [(1, g, int(i < positives), float(i < 50), 0) for g, positives in (("A", 20), ("B", 30), ("C", 10))
            for i in range(100)] + [(1, "A", 0, 0.0, 0)]
    return spark.createDataFrame(rows, "model_id long, team string, score long, other double, label_value long")


def test_requests_are_judged_by_their_own_parameters_and_columns(spark):
    def request(number, method="majority", model=1, protected=("team",), score="score", label="label_value", chosen=None,
                tau=None, least=0):
        return number, model, protected and list(protected), score, label, method, chosen, tau, least

    asked = [request(1), request(2, "minority"), request(3, "custom", chosen=[("team", "C")]), request(4, "best_performance"),
             request(5, score="other"), request(6, tau=4.0), request(7, least=101),
             request(11, "Majority"), request(12, protected=()), request(13, protected=None), request(14, protected=["city"]),
             request(15, score="city"), request(16, label="city"), request(17, tau=0.5), request(18, model=9),
             request(19, "custom", chosen=[("team", "D")])]
    audits = requests.audit_requests(spark.createDataFrame(asked, REQUEST), {"cases": cases_of(spark)})
    found = {}
    for r in audits.groups.collect():
        found.setdefault(r.request_id, {})[r.attribute_value] = (r.fpr_ref_value, round(r.fpr_disparity, 2), r.fairness_conclusion)
    a = 20 / 101
    assert found[1] == found[7] == {"A": ("A", 1.0, "Fair"), "B": ("A", round(0.3 / a, 2), "Unfair"), "C": ("A", round(0.1 / a, 2), "Unfair")}
    assert found[2] == {"A": ("B", round(a / 0.3, 2), "Unfair"), "B": ("B", 1.0, "Fair"), "C": ("B", 0.33, "Unfair")}
    assert found[3] == found[4] == {"A": ("C", round(a / 0.1, 2), "Unfair"), "B": ("C", 3.0, "Unfair"), "C": ("C", 1.0, "Fair")}
    assert {v[2] for v in found[5].values()} == {v[2] for v in found[6].values()} == {"Fair"}
    refused = {r.request_id: r.error for r in audits.refused.collect()}
    assert set(refused) == set(range(11, 20)) and set(found) == set(range(1, 8))
    assert refused[11] == "unknown reference method Majority" and refused[17] == "fairness threshold below 1"
    assert refused[12] == refused[13] == "no protected attributes" and refused[18] == "model has no predictions"
    assert refused[14] == refused[15] == refused[16] == "a protected, score or label column is not in the predictions"
    assert refused[19] == "unknown reference value D"


def test_no_rows_are_read_when_every_request_is_refused(spark):
    asked = [(1, 1, [], "score", "label_value", "majority", None, None, 0)]
    audits = requests.audit_requests(spark.createDataFrame(asked, REQUEST), {"cases": cases_of(spark)})
    assert audits.groups.count() == audits.accepted.count() == 0 and audits.refused.count() == 1


def test_report_covers_both_tasks_and_models_of_many_classes(spark):
    # Model 2 names 150 classes and is always right in the north, never in the south.
    many = spark.createDataFrame([(2, side, f"c{i % 150:03}", f"c{(i + (side == 'south')) % 150:03}") for side in ("north", "south")
                                  for i in range(300)] + [(2, "south", "x", "x")],
                                 "model_id long, side string, score string, label_value string")
    made = report.report([(cases_of(spark), ["team"]), (many, ["side"])])
    rows = {r.model_id: r for r in made.verdicts.collect()}
    assert len(rows) == 2 and {r.model_id: r.binary for r in made.tasks.collect()} == {1: True, 2: False}
    assert (rows[1].attribute_values, rows[1].fairness_conclusion, rows[1].unfair_classes) == (["A", "B", "C"], "Unfair", [])
    assert (rows[2].attribute_name, rows[2].fairness_conclusion, len(rows[2].unfair_classes)) == ("side", "Unfair", 150)
    spread = {(r.attribute_value, r.kind, r.outcome_value): r.rows for r in made.outcome_distribution.where("model_id = 1").collect()}
    assert spread[("B", "predicted", "1.0")] == 30
    tiles = {(r.attribute_value, r.tile_rank) for r in made.fpr_chart.where("model_id = 1").collect()}
    assert tiles == {("A", 1), ("B", 2), ("C", 3)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_report_agrees_with_the_separate_audits(spark, data_dir, data):
    folder = f"{data_dir}/{data}"
    rows = report.model_fairness_report(spark, folder).collect()
    found = {(r.model_id, r.attribute_name): r.fairness_conclusion for r in rows if r.attribute_name}
    apart = {(r.model_id, r.attribute_name): r.fairness_conclusion
             for job in (cases.fairness_summary, classes.fairness_overall) for r in job(spark, folder).collect()}
    assert apart.items() <= found.items()
    assert {r.model_id for r in rows} >= {r.model_id for r in spark.read.parquet(f"{folder}/models.parquet").collect()}
