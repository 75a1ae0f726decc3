"""CSV uploads against Python's csv module, JSON round trips, late outcomes and streaming restarts."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fairgauge.operators.outcomes import current_rows, merge_outcomes, upsert_outcomes
from fairgauge.sources import uploads as U
from fairgauge.sources.records import finite_or_null, read_records, write_records

# Made-up uploads for the test: a UTF-8 file with a byte-order mark and carriage
# returns, a Latin-1 file with quoted text, and a malformed file.
UPLOADS = {
    1: ["﻿id,genero,score,label_value,observaciones\r", '1,F,1,0,"dijo ""hola"", adiós"\r',
        "2,M,NA,1,\r", "3,,0,0,nan\r"],
    2: ["id,region,ingreso,activo", "1,Ñuble,10.5,TRUE", "2,Sur,n/a,false", '3,"Los Ríos",7,true'],
    3: ["a,b", "1,2", "3"],
}
ENCODING = {1: "utf-8", 2: "latin-1", 3: "utf-8"}


@pytest.fixture(scope="module")
def upload_lines(spark):
    rows = []
    for uid, lines in UPLOADS.items():
        for i, line in enumerate(lines):
            rows.append((uid, i + 1, bytearray(line.encode(ENCODING[uid]))))
    return spark.createDataFrame(rows, "upload_id long, line_no long, raw binary")


def test_cells_match_python_csv(upload_lines):
    parsed = U.parse_lines(upload_lines)
    got = {(r.upload_id, r.line_no, r.column_name): (r.value, r.column_type, r.encoding)
           for r in U.cells(parsed).collect()}
    want = {}
    for uid, lines in UPLOADS.items():
        text = [ln.lstrip("﻿").rstrip("\r") for ln in lines]
        table = list(csv.reader(text))
        if any(len(r) != len(table[0]) for r in table):
            continue
        for i, r in enumerate(table[1:]):
            for h, v in zip(table[0], r):
                want[(uid, i + 2, h)] = None if v in U.NULL_TOKENS else v
    assert {k: v[0] for k, v in got.items()} == want
    types = {(k[0], k[2]): v[1] for k, v in got.items()}
    assert types[(1, "id")] == "long" and types[(1, "score")] == "long" and types[(1, "genero")] == "string"
    assert types[(2, "ingreso")] == "double" and types[(2, "activo")] == "boolean"
    assert {v[2] for k, v in got.items() if k[0] == 2} == {"latin-1"}
    assert [r.upload_id for r in U.quarantine(parsed).collect()] == [3]


def test_json_records_round_trip(spark):
    df = spark.createDataFrame([(1, "a", float("nan"), None, True), (2, "b", float("inf"), 0.5, None)],
                               "k long, s string, x double, y double, f boolean")
    folder = tempfile.mkdtemp(prefix="records-")
    paths = write_records({"t": df}, os.path.join(folder, "out"))
    back = read_records(spark, paths["t"], df.schema).orderBy("k").collect()
    assert back == finite_or_null(df).orderBy("k").collect()
    text = "".join(open(os.path.join(paths["t"], f)).read() for f in os.listdir(paths["t"]) if f.endswith(".json"))
    assert '"x":null' in text and '"y":null' in text and "NaN" not in text


def test_merge_outcomes_is_order_and_batch_independent(spark):
    cases = spark.createDataFrame(
        [(1, 10, "2020-01-01 00:00:00", 1.0, None), (1, 10, "2020-03-01 00:00:00", 0.0, None),
         (1, 10, "2020-03-01 00:00:00", 0.0, None), (2, 20, "2020-01-05 00:00:00", 1.0, 0)],
        "case_id long, model_id long, loaded_at string, score double, label_value long")
    outcomes = spark.createDataFrame(
        [(1, "2021-01-01 00:00:00", 0), (1, "2021-06-01 00:00:00", 1), (1, "2021-06-01 00:00:00", 0),
         (2, "2021-01-01 00:00:00", None), (9, "2021-01-01 00:00:00", 1)],
        "case_id long, observed_at string, label_value long")
    current = current_rows(cases)
    assert {(r.case_id, r.loaded_at) for r in current.collect()} == {(1, "2020-03-01 00:00:00"),
                                                                      (2, "2020-01-05 00:00:00")}
    merged, quarantine = merge_outcomes(current, outcomes)
    one = {r.case_id: (r.label_value, r.label_source) for r in merged.collect()}
    assert one == {1: (1, "outcome"), 2: (0, "original")}
    assert [r.case_id for r in quarantine.collect()] == [9]
    first, _ = merge_outcomes(current, outcomes.where(F.col("observed_at") < "2021-03-01"))
    both = upsert_outcomes(first, outcomes.where(F.col("observed_at") >= "2021-03-01"), current)
    assert {r.case_id: (r.label_value, r.label_source) for r in both.collect()} == one


def test_stream_survives_restart(spark):
    from fairgauge.streaming import counts as S
    base = tempfile.mkdtemp(prefix="stream-")
    rows = [(1, "a", "x", "y", 1.0, 1), (1, "b", "x", None, 1.0, 0), (1, "a", None, "y", 0.0, 0),
            (2, "a", "x", "y", None, 1), (2, "a", "x", "y", 0.0, 1)] * 3
    df = spark.createDataFrame(rows, "model_id long, race string, sex string, age_cat string, score double, "
                                     "label_value long")
    source = f"{base}/source"
    for i, part in enumerate(df.randomSplit([1.0, 1.0, 1.0], seed=1)):
        part.write.mode("append").parquet(source)
        q = S.start_confusion_counts(spark, source, df.schema, f"{base}/counts", f"{base}/ckpt",
                                     ["race", "sex", "age_cat"])
        q.awaitTermination()
    got = {(r.model_id, r.attribute_name, r.attribute_value): (r.tp, r.fp, r.tn, r.fn, r.total_rows)
           for r in S.read_confusion_counts(spark, f"{base}/counts").collect()}
    assert got[(1, "race", "a")] == (3, 0, 3, 0, 6)
    assert got[(2, "race", "a")] == (0, 0, 0, 3, 6)
    assert got[(1, "sex", "x")] == (3, 3, 0, 0, 6)


def test_a_batch_takes_all_files_that_landed(spark):
    from fairgauge.streaming import counts as S
    base = tempfile.mkdtemp(prefix="stream-")
    df = spark.createDataFrame([(1, "a", 1.0, 1), (1, "a", 0.0, 1)] * 4, "model_id long, race string, score double, label_value long")
    for _ in range(2):
        df.repartition(4).write.mode("append").parquet(f"{base}/source")
        S.start_confusion_counts(spark, f"{base}/source", df.schema, f"{base}/counts", f"{base}/ckpt", ["race"],
                                 files_per_batch=None).awaitTermination()
    assert len(os.listdir(f"{base}/counts")) == 2
    assert [(r.tp, r.fn, r.total_rows) for r in S.read_confusion_counts(spark, f"{base}/counts").collect()] == [(8, 8, 16)]
