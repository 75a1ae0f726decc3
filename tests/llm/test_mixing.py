from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fairgauge.llm.mixing import leaf_budgets, mix
from tests.llm.rows import SCHEMA, odd_documents


def budgets(spark, leaves, weights, share, epochs):
    df = spark.createDataFrame(leaves, "domain string, source string, tokens long")
    return {r.leaf: r.budget for r in leaf_budgets(df, ["domain", "source"], weights, share, epochs).collect()}


def test_siblings_make_up_for_a_shortage_before_other_branches(spark):
    leaves = [("web", "a", 100), ("web", "b", 900), ("books", "c", 1000)]
    got = budgets(spark, leaves, {}, 0.6, 1)
    # 1,200 tokens: 600 for each domain; source a has but 100 of its 300, so b takes 500.
    assert got == pytest.approx({'{"domain":"web","source":"a"}': 100, '{"domain":"web","source":"b"}': 500,
                                 '{"domain":"books","source":"c"}': 600})


def test_other_branches_take_over_when_all_siblings_are_full(spark):
    leaves = [("web", "a", 100), ("web", "b", 100), ("books", "c", 2000), ("none", "d", 50)]
    got = budgets(spark, leaves, {"domain": {"none": 0.0}}, 0.4, 2)
    assert got == pytest.approx({'{"domain":"web","source":"a"}': 200, '{"domain":"web","source":"b"}': 200,
                                 '{"domain":"books","source":"c"}': 480})


def test_leaves_meet_their_budgets(spark):
    docs = odd_documents(spark, 600)
    rows = mix(docs, ["lang", "source"], {"lang": {"en": 0.8, "de": 0.2}, "source": {"b": 3.0}}, max_epochs=3).collect()
    again = mix(docs, ["lang", "source"], {"lang": {"en": 0.8, "de": 0.2}, "source": {"b": 3.0}}, max_epochs=3).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert max(r.epoch for r in rows) <= 2
    leaf = {r.doc_id: (r.lang, r.source) for r in docs.collect()}
    epochs = defaultdict(set)
    for r in rows:
        epochs[r.doc_id].add(r.epoch)
    times = defaultdict(set)
    for doc, name in leaf.items():
        assert epochs[doc] == set(range(len(epochs[doc])))
        times[name].add(len(epochs[doc]))
    assert all(max(n) - min(n) <= 1 for n in times.values())
    total = sum(-(-len((r.text or "").encode()) // 4) for r in docs.collect())
    assert 0.8 * total < sum(r.tokens for r in rows) <= total


def test_named_languages_keep_their_shares_beside_rows_without_one(spark):
    langs = ["en", "de", "fr", "es", None, None, "xx"]
    docs = spark.createDataFrame([(i, "four" * 10, langs[i % 7], "a", 0) for i in range(7000)], SCHEMA)
    weights = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
    tokens = {r.lang: r.t for r in mix(docs, ["lang", "source"], {"lang": weights}).groupBy("lang").agg(F.sum("tokens").alias("t")).collect()}
    shares = {lang: t / sum(tokens.values()) for lang, t in tokens.items()}
    assert shares == pytest.approx({k: 0.99 * w for k, w in weights.items()} | {None: 0.005, "xx": 0.005}, abs=0.001)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA), ["lang"], {}).count() == 0


def test_documents_meet_their_draws_without_a_shuffle(spark):
    docs = spark.createDataFrame([(i, "some words " * i, "en", "ab"[i % 2], 0) for i in range(40)], SCHEMA)
    plan = mix(docs, ["lang", "source"], {})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
