"""Coverage, spellings, cutoffs and refused files."""

import pytest
from pyspark.sql import functions as F

from fairgauge.plans import coverage, coverage_sql, outcomes, requests, uploads
from fairgauge.sources.uploads import parse_lines
from tests.oracle import differences, duck


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (coverage.audit_coverage, coverage_sql.AUDIT_COVERAGE_SQL),
    (coverage.rejected_custom_models, coverage_sql.REJECTED_CUSTOM_MODELS_SQL),
    (outcomes.quarantined_outcomes, coverage_sql.QUARANTINED_OUTCOMES_SQL),
])
def test_job_returns_what_its_sql_states(spark, data_dir, data, job, sql):
    folder = f"{data_dir}/{data}"
    assert differences(job(spark, folder).toPandas(), duck(folder, sql)) == []


def test_spellings_of_one_group_take_the_commonest(spark):
    # Made-up spellings of two regions.
    values = ["Norte Grande"] * 3 + ["norte-grande", " Norte  Grande\t", "Sur", "sur", None]
    df = spark.createDataFrame([(v,) for v in values], "region string")
    found = {r.attribute_value: (r.clean_value, r.changed, r.rows) for r in coverage.spellings(df, ["region"]).collect()}
    assert found == {
        "Norte Grande": ("Norte Grande", False, 3), "norte-grande": ("Norte Grande", True, 1),
        " Norte  Grande\t": ("Norte Grande", True, 1), "Sur": ("Sur", False, 1), "sur": ("Sur", True, 1)}
    clean = coverage.with_clean_values(df, ["region"]).groupBy("region").count().collect()
    assert {r.region: r["count"] for r in clean} == {"Norte Grande": 5, "Sur": 2, None: 1}


def test_higher_cutoffs_never_predict_more_positives(spark, data_dir):
    rows = coverage.audit_by_cutoff(spark, f"{data_dir}/sf0.01").orderBy("model_id", "attribute_name", "cutoff").collect()
    for a, b in zip(rows, rows[1:]):
        if (a.model_id, a.attribute_name) == (b.model_id, b.attribute_name):
            assert b.cutoff == a.cutoff + 1 and b.positive_share <= a.positive_share


def test_files_are_refused_for_the_first_reason_that_holds(spark):
    # Made-up files, one for each reason and two that are fine.
    head = "race,sex,age_cat,score,label_value"
    files = {
        1: [head, "A,F,old,1,0", "A,F,old,1"],
        2: ["race,,age_cat,Score,label_value", "A,F,old,7,0"],
        3: [head, "A,F,old,0.5,1", "A,F,old,1,2"],
        4: ["x," + head, "n,A,F,old,1.0,NA", "n,B,M,old,none,1"],
        5: [head],
    }
    lines = spark.createDataFrame([(i, n, bytearray(t.encode()), f"{i}.csv") for i, ts in files.items()
                                   for n, t in enumerate(ts, 1)], "upload_id long, line_no long, raw binary, file_name string")
    parsed = parse_lines(lines)
    found = {r.upload_id: (r.reason, r.problem_columns) for r in uploads.refusals(parsed).collect()}
    assert found == {1: ("malformed", []), 2: ("missing_column", ["sex", "score"]),
                     3: ("not_binary", ["score", "label_value"])}
    loaded = uploads.prediction_rows(parsed.where(F.col("upload_id") == 4)).orderBy("line_no").collect()
    assert [(r.race, r.score, r.label_value) for r in loaded] == [("A", 1.0, None), ("B", None, 1.0)]


def test_request_tables_roll_up_to_the_batch_verdicts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    groups = requests.audit_request_tables(spark, folder).toPandas()
    verdicts = {(r.request_id, r.attribute_name): r.fairness_conclusion
                for r in requests.audit_request_batch(spark, folder).where("fairness_conclusion IS NOT NULL").collect()}
    found = {}
    for (request, _, attribute), g in groups.groupby(["request_id", "class", "attribute_name"], dropna=False):
        kept = g if g.insufficient_sample.all() else g[~g.insufficient_sample]
        unfair = (kept.fairness_conclusion == "Unfair").any() or found.get((request, attribute)) == "Unfair"
        found[request, attribute] = "Unfair" if unfair else "Fair"
    assert found == verdicts and set(found.values()) == {"Fair", "Unfair"}
