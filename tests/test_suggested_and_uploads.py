"""Audits that start from a profile, and the alerts of many uploads at once. All rows are made up."""

from fairgauge.plans.loans import audit_suggested
from fairgauge.plans.profile import profile
from fairgauge.plans.uploads import every_upload_alert
from fairgauge.sources.uploads import parse_lines

LINES = "upload_id long, line_no long, raw binary"


def upload(number, lines):
    return [(number, i, bytearray(line.encode())) for i, line in enumerate(lines, 1)]


def alerts_of(spark, uploads):
    found = {}
    for r in every_upload_alert(parse_lines(spark.createDataFrame(uploads, LINES))).orderBy("upload_id", "position").collect():
        found.setdefault(r.upload_id, []).append((r.position, r.level, r.type, r.column_a, r.column_b))
    return found


def test_alerts_of_an_upload_do_not_depend_on_others(spark):
    # 100 lines: a unique id, a constant, town and its region (always together), a group of 4 lines, a third missing.
    lines = ["id,kind,town,region,group,gap"] + [
        f"n{i},k,{'ab'[i % 2]},{'AB'[i % 2]},{'rare' if i < 4 else 'usual'},{'' if i % 3 == 0 else 'xyz'[i % 3]}" for i in range(100)]
    first = upload(1, lines)
    alone = alerts_of(spark, first)
    assert alone == {1: [
        (1, "critical", "missing", "gap", None), (2, "warning", "constant", "kind", None),
        (3, "warning", "imbalance", "group", None), (4, "warning", "small_group", "group", None),
        (5, "warning", "small_group", "gap", None), (6, "warning", "proxy", "town", "region"),
        (7, "info", "high_cardinality", "id", None)]}
    more = first + upload(2, ["id,id", "1,2"]) + upload(3, ["a,b", "1"]) + upload(4, ["town,kind"])
    together = alerts_of(spark, more)
    assert together == alone | {2: [(1, "warning", "constant", "id", None), (2, "warning", "constant", "id", None)],
                                4: [(1, "warning", "constant", "town", None), (2, "warning", "constant", "kind", None)]}


def test_alerts_equal_those_of_a_profile(spark):
    rows = [(f"r{i % 7}", "xy"[i % 2], f"t{i % 14}", None if i % 5 else "v") for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    expected = [tuple(r) for r in profile(df).alerts.orderBy("position").collect()]
    lines = ["a,b,c,d"] + [",".join(v or "" for v in r) for r in rows]
    assert alerts_of(spark, upload(1, lines))[1] == expected and expected


def test_suggested_attributes_are_audited_with_their_proxies(spark):
    # Region follows town. Of 100 negatives each, north has 50 false positives and south 10.
    rows = [(i, town, region, "MF"[i % 2], int(i < positives), 0)
            for town, region, positives in (("n", "north", 50), ("s", "south", 10)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, town string, region string, sex string, approved long, paid long")
    found = {(r.attribute_name, r.attribute_value): (r.group_size, r.fpr, r.fairness_conclusion, r.proxies)
             for r in audit_suggested(df, "approved", "paid").collect()}
    assert found == {("town", "n"): (100, 0.5, "Fair", ["region"]), ("town", "s"): (100, 0.1, "Unfair", ["region"]),
                     ("region", "north"): (100, 0.5, "Fair", ["town"]), ("region", "south"): (100, 0.1, "Unfair", ["town"]),
                     ("sex", "M"): (100, 0.3, "Fair", []), ("sex", "F"): (100, 0.3, "Fair", [])}
    assert audit_suggested(df.drop("town", "region", "sex"), "approved", "paid").collect() == []
    assert audit_suggested(df.withColumn("approved", df.approved * 2), "approved", "paid").collect() == []
