"""Inputs that once gave wrong or missing results."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from fairgauge.functions.dates import utc_date
from fairgauge.operators import association, columns
from fairgauge.operators.roles import detect_task
from fairgauge.plans import classes
from fairgauge.sources.uploads import split_fields


def test_every_class_of_a_model_with_many(spark, tmp_path):
    rows = [(i, 1, f"c{i % 150}", f"c{i % 149}") for i in range(300)]
    df = spark.createDataFrame(rows, "prediction_id long, model_id long, score string, label_value string") \
        .withColumns({c: F.lit("x") for c in ("genero", "region", "tramo_edad")})
    df.write.parquet(str(tmp_path / "class_predictions.parquet"))
    assert classes.binarize_one_vs_rest(spark, str(tmp_path)).count() == 300 * 150


def test_a_model_without_values_keeps_its_row(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1.0, 0.0)], "model_id long, score double, label_value double")
    got = {r.model_id: (r.task, r.n_classes, r.classes) for r in detect_task(df, ["model_id"]).collect()}
    assert got == {1: ("binary", 0, []), 2: ("binary", 2, ["0.0", "1.0"])}


def test_lines_of_many_quotes_and_commas(spark):
    lines = ['a,"b,c",d', '"x ""y"", z",', '""' * 50_000 + ",end", "," * 50_000]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"))).collect()]
    assert got[:2] == [["a", '"b,c"', "d"], ['"x ""y"", z"', ""]]
    assert [len(g) for g in got[2:]] == [2, 50_001]


@pytest.mark.parametrize("below,above", [(0, 2), (3002, 0), (0, 5000), (40, 8)])
def test_median_with_infinite_values(spark, below, above):
    values = sorted([float(i) for i in range(3001)] + [-math.inf] * below + [math.inf] * above)
    cells = spark.createDataFrame([("x", v) for v in values], "column_name string, v double")
    assert columns.exact_medians(cells).first()["median"] == statistics.median(values)


def test_no_numeric_columns(spark):
    df = spark.createDataFrame([("a",)], "x string")
    assert columns.numeric_stats(df, []).count() == columns.histogram(df, []).count() == 0


def test_pairs_without_shared_rows(spark):
    df = spark.createDataFrame([("a", None), (None, "b")], "x string, y string")
    v = association.cramers_v(association.pair_counts(df, [], [("x", "y")]))
    assert [tuple(r) for r in association.every_pair(v, [("x", "y")]).collect()] == [("x", "y", 0, 0.0)]


def test_days_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        day = spark.sql("SELECT timestamp_micros(1704067200000000) AS t").select(utc_date(F.col("t")).cast("string"))
        assert day.first()[0] == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
