"""Plan shape of the audit: one pruned scan, partial aggregation, no Python evaluation."""

from fairgauge.plans import cases, classes


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_binary_audit_reads_input_once_with_pruned_columns(spark, data_dir):
    plan = executed(cases.audit_binary_models(spark, f"{data_dir}/sf0.01"))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan
    assert "notes" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("Exchange") == 2


def test_multiclass_audit_has_no_python_and_reuses_its_counts(spark, data_dir):
    df = classes.audit_multiclass_models(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = executed(df)
    assert "Python" not in plan
    # The class margins are counted once and persisted; every later branch reads them from memory.
    assert "InMemoryTableScan" in plan
