"""Counts over pairs of columns, medians and offending values, against brute force."""

import random
import statistics
from collections import Counter
from itertools import combinations

from fairgauge.operators import association, columns
from fairgauge.operators.roles import validate_binary


def test_pair_counts_equal_brute_force_for_few_and_many_values(spark):
    rng = random.Random(5)
    sizes = {"a b": 2, "c.d": 5, "many": 300, "more": 200, "empty": 0}
    rows = [tuple(rng.choice([None, *map(str, range(n))]) for n in sizes.values()) for _ in range(3000)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in sizes)).repartition(3)
    want = Counter((a, b, r[i], r[j]) for (i, a), (j, b) in combinations(enumerate(sizes), 2)
                   for r in rows if r[i] is not None and r[j] is not None)
    found = association.pair_counts(df, list(sizes)).collect()
    assert {tuple(r)[:4]: r["count"] for r in found} == want and len(found) == len(want)


def test_pair_counts_copy_no_row_per_pair(spark):
    df = spark.range(10).selectExpr(*[f"id % {i + 2} AS c{i}" for i in range(40)])
    plan = association.pair_counts(df, df.columns)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan


def test_medians_are_exact_whatever_the_bracket(spark):
    rng = random.Random(6)
    values = {"even": [rng.gauss(0, 1) for _ in range(5000)], "odd": [float(rng.randrange(7)) for _ in range(4001)],
              "one": [3.5], "infinite": [float("-inf")] * 3 + [1.0, 2.0, float("inf")]}
    cells = spark.createDataFrame([(c, v) for c, vs in values.items() for v in vs], "column_name string, v double")
    want = {c: statistics.median(vs) for c, vs in values.items()}
    for around in (None, {c: (10.0, 11.0) for c in values}, {c: (-11.0, -10.0) for c in values}):
        assert {r.column_name: r.median for r in columns.exact_medians(cells, around, bins=50).collect()} == want


def test_offending_values_are_counted_and_the_smallest_named(spark):
    rows = [(1, 1.0, 0.0), (1, 0.0, None), (2, None, None), *[(3, i / 2, 1.0) for i in range(30)], (3, 0.5, float("nan"))]
    df = spark.createDataFrame(rows, "m int, score double, label_value double")
    got = {(r.m, r.column_name): (r.n_invalid, r.smallest_invalid, r.valid) for r in validate_binary(df, ["m"]).collect()}
    fine = (0, [], True)
    assert got == {(1, "score"): fine, (1, "label_value"): fine, (2, "score"): fine, (2, "label_value"): fine,
                   (3, "score"): (29, [0.5, *[i / 2 for i in range(3, 12)]], False), (3, "label_value"): fine}


def test_profile_keeps_few_values_of_an_identifier_and_scans_once(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5000).selectExpr("concat('r', id) AS ident", "IF(id % 9 = 0, NULL, id % 40) AS k").write.parquet(path)
    both = columns.totals_and_commonest(columns.value_counts(spark.read.parquet(path)))
    rows = both.collect()
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("== Initial Plan ==")[0]
    kept = Counter(r.column_name for r in rows if r.value is not None)
    assert kept == {"ident": 50, "k": 40}
    totals = {r.column_name: (r.rows, r.missing, r.n_unique) for r in rows if r.value is None}
    assert totals == {"ident": (5000, 0, 5000), "k": (5000, 556, 40)}
    assert sum(r["count"] for r in rows if r.column_name == "k" and r.value is not None) == 5000 - 556
