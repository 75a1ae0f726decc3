"""Profile jobs over a credit-application table, before its approval model is audited.

Each function takes the session and the folder holding ``loan_applications.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairgauge.operators import alerts as A
from fairgauge.operators import association
from fairgauge.operators import columns as C
from fairgauge.operators.roles import bind_roles
from fairgauge.plans.audit import audit_binary
from fairgauge.plans.profile import column_profile, eligible, profile
from fairgauge.sources.tables import read_table

PROTECTED = ["genero", "edad"]
SHARE_COLUMNS = ["genero", "region", "nse", "comuna"]
OUTCOME = "aprobado"
PAIRS = [("comuna", "nse"), ("comuna", "region"), ("nse", "region"), ("genero", "canal"), ("genero", "aprobado"),
         ("plazo_meses", "aprobado")]


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_applications")


def profile_loan_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: counts, kind, balance and role hint (the profile's column table)."""
    return profile(loans(spark, folder)).columns.select(
        "column_name", "missing", "missing_pct", "n_unique", "kind", "categorical_like", "evenness",
        "balance_label", "role_hint")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = column_profile(loans(spark, folder))
    return C.dataset_summary(counts)


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    vc, counts = column_profile(loans(spark, folder))
    return C.top_values(vc, counts)


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    df = loans(spark, folder)
    _, counts = column_profile(df)
    return C.numeric_stats(df, eligible(counts)["numeric"])


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    df = loans(spark, folder)
    _, counts = column_profile(df)
    return C.histogram(df, eligible(counts)["numeric"])


def cramers_v(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded V and n for a fixed list of column pairs."""
    counts = association.pair_counts(loans(spark, folder), [], PAIRS)
    return association.every_pair(association.cramers_v(counts), PAIRS).select("column_a", "column_b", "n", "cramers_v")


def association_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile(loans(spark, folder)).associations.select("column_a", "column_b", "cramers_v")


def crosstabs(spark: SparkSession, folder: str) -> DataFrame:
    return profile(loans(spark, folder)).crosstabs


def alert_missing(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = column_profile(loans(spark, folder))
    return A.missing(counts).select("column_name", "level", "missing_pct")


def alert_constant(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = column_profile(loans(spark, folder))
    return A.constant(counts).select("column_name", "level", "n_unique")


def alert_high_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = column_profile(loans(spark, folder))
    return A.high_cardinality(counts).select("column_name", "level", "n_unique")


def alert_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    vc, counts = column_profile(loans(spark, folder))
    return A.imbalance(counts, C.top_values(vc, counts)).select("column_name", "level", "top_value", "top_pct")


def alert_small_group(spark: SparkSession, folder: str) -> DataFrame:
    vc, counts = column_profile(loans(spark, folder))
    return A.small_group(counts, C.top_values(vc, counts)).select(
        "column_name", "level", "n_small", "named", "named_counts")


def alert_proxy(spark: SparkSession, folder: str) -> DataFrame:
    return A.proxy(profile(loans(spark, folder)).associations).select(
        "column_a", "column_b", "level", "cramers_v")


def alerts_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return profile(loans(spark, folder)).alerts


def small_group_all_values(spark: SparkSession, folder: str, min_group_size: int = 50) -> DataFrame:
    """Every value of a categorical-like column counted below the minimum, with its rank."""
    vc, counts = column_profile(loans(spark, folder))
    cat = counts.where("categorical_like").select("column_name")
    ranked = C.ranked_values(vc.join(cat, "column_name", "left_semi"))
    return ranked.where(F.col("count") < min_group_size).select("column_name", "value", "count", "rank")


def proxy_scan_protected(spark: SparkSession, folder: str) -> DataFrame:
    """V of each protected categorical-like column against every other categorical-like column."""
    df = loans(spark, folder)
    _, counts = column_profile(df)
    cat = eligible(counts)["categorical_like"]
    protected = [p for p in PROTECTED if p in cat]
    pairs = [(p, o) for p in protected for o in cat if o != p]
    v = association.every_pair(association.cramers_v(association.pair_counts(df, [], pairs)), pairs)
    return v.select(F.col("column_a").alias("protected_column"), F.col("column_b").alias("other_column"),
                    "cramers_v", association.proxy_level(F.col("cramers_v")).alias("proxy_level"))


def outcome_share_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each approval outcome within each value of a protected or proxy column."""
    df = loans(spark, folder)
    counts = association.pair_counts(df, [], [(c, OUTCOME) for c in SHARE_COLUMNS])
    w = Window.partitionBy("column_a", "value_a")
    return counts.select(
        F.col("column_a").alias("column_name"), F.col("value_a").alias("value"),
        F.col("value_b").cast("long").alias("outcome"), F.col("count").alias("rows"),
        (F.col("count") * 100.0 / F.sum("count").over(w)).alias("share_pct"))


def audit_suggested(df: DataFrame, score: str, label: str, strong: float = 0.5) -> DataFrame:
    """Audit a binary model on every column that the profile of its data suggests as protected.

    These are the columns of few distinct values whose role hint is ``protected``. ``proxies``
    lists the other ones with a Cramér's V of ``strong`` or more, in table order. Without
    such a column, or with a score or label that is not 0 or 1, there are no rows.
    """
    report = profile(df)
    suggested = report.columns.where("categorical_like AND role_hint = 'protected'").select("position", "column_name")
    attributes = [r["column_name"] for r in sorted(suggested.collect())]
    # A table of nulls alone stands in where nothing is suggested, so that the result keeps its columns.
    bound = bind_roles(df if attributes else df.limit(0).withColumn("_none", F.lit(None).cast("string")),
                       attributes or ["_none"], score, label)
    proxies = report.associations.where(
        F.col("column_a").isin(attributes) & F.col("column_b").isin(attributes) & (F.col("pos_a") != F.col("pos_b"))
        & (F.col("cramers_v") >= strong)) if len(attributes) > 1 else None
    groups = audit_binary(bound, attributes or ["_none"]).bias_metrics.select(
        "attribute_name", "attribute_value", "group_size", "fpr", "fpr_disparity", "insufficient_sample", "fairness_conclusion")
    if proxies is None:
        return groups.withColumn("proxies", F.array().cast("array<string>"))
    listed = proxies.groupBy(F.col("column_a").alias("attribute_name")).agg(
        F.sort_array(F.collect_list(F.struct("pos_b", "column_b")))["column_b"].alias("proxies"))
    return groups.join(listed, "attribute_name", "left") \
        .withColumn("proxies", F.coalesce("proxies", F.array().cast("array<string>")))


def audit_suggested_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit loan approvals on every column that the profile suggests as protected, naming its proxies."""
    return audit_suggested(loans(spark, folder), OUTCOME, "pago_ok")
