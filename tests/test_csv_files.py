"""CSV files read by path. All rows are made up for the tests."""

import pytest

from fairgauge import audit
from fairgauge.sources.csv import read_csv

HEADER = "race,sex,score,label_value,note"


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_files_of_both_encodings_become_one_typed_table(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("﻿race,sex,score,label_value,note\r\nÑ,F,1,0,\"says \"\"hi\"\", twice\"\r\nB,NA,0,1,\r\n".encode())
    (tmp_path / "b.csv").write_bytes("sex,race,label_value,score,weight\nM,Ñandú,N/A,1,2.5\nF,B,1\n".encode("latin-1"))
    table = read_csv(spark, str(tmp_path))
    assert dict(table.dtypes) == {"race": "string", "sex": "string", "score": "bigint", "label_value": "bigint",
                                  "note": "string", "weight": "double"}
    assert rows(table) == sorted([("Ñ", "F", 1, 0, 'says "hi", twice', None), ("B", None, 0, 1, None, None),
                                  ("Ñandú", "M", 1, None, None, 2.5), ("B", "F", None, 1, None, None)], key=repr)


def test_a_schema_picks_and_types_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,race,score\n1,A,0.5\n2,B,high\n")
    table = read_csv(spark, str(tmp_path / "a.csv"), "race string, score double, extra long")
    assert rows(table) == [("A", 0.5, None), ("B", None, None)]


def test_lines_longer_than_the_header_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(ValueError, match="a.csv"):
        read_csv(spark, str(tmp_path))


def test_a_large_file_is_read_by_many_tasks_and_can_be_audited(spark, tmp_path):
    # 2,000 false positives in 4,000 negatives of group A, 400 in 4,000 of group B.
    lines = [f"{g},F,{int(i < positives)},0,{'x' * 40}" for g, positives in (("A", 2000), ("B", 400)) for i in range(4000)]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        table = read_csv(spark, str(tmp_path))
        assert table.rdd.getNumPartitions() > 4
        found = {r.attribute_value: (r.fpr, r.fpr_disparity, r.fairness_conclusion)
                 for r in audit(table, ["race"]).bias_metrics.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {"A": (0.5, 1.0, "Fair"), "B": (0.1, 0.2, "Unfair")}
