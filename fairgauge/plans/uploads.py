"""Jobs over raw CSV uploads: ingest, preview, profile and audit each file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.operators import alerts
from fairgauge.operators import columns as C
from fairgauge.operators.association import cramers_v
from fairgauge.operators.columns import role_hint
from fairgauge.operators.counts import binary_cells, finish_counts
from fairgauge.operators.roles import LABEL, SCORE
from fairgauge.plans.audit import judge
from fairgauge.sources import uploads as U
from fairgauge.sources.tables import read_table, written

AUDIT_ATTRIBUTES = ["race", "sex", "age_cat"]
AUDIT_NEEDS = [*AUDIT_ATTRIBUTES, "score", "label_value"]
FILE_TABLES = ["upload_lines", "partner_lines"]
PREVIEW_ROWS = 5


def parsed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return U.parse_lines(read_table(spark, folder, "upload_lines"))


def ingest_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cells of every well-formed upload."""
    return U.cells(parsed_uploads(spark, folder)).select(
        "upload_id", "line_no", "column_name", "value", "column_type", "encoding")


def quarantined_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return U.quarantine(parsed_uploads(spark, folder))


def over_all_files(spark: SparkSession, folder: str, job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``job`` over the parsed lines of own and partner uploads, with the table's name in front as ``source``."""
    parts = [job(U.parse_lines(read_table(spark, folder, t))).select(F.lit(t).alias("source"), "*") for t in FILE_TABLES]
    return parts[0].unionByName(parts[1])


def upload_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """The inferred type of every column of every well-formed upload."""
    return over_all_files(spark, folder, U.schemas)


def lacking_columns() -> Column:
    """The columns an audit needs that the header does not name."""
    return F.filter(F.array(*[F.lit(n) for n in AUDIT_NEEDS]), lambda n: ~F.array_contains("header", n))


def prediction_rows(parsed: DataFrame) -> DataFrame:
    """The data lines of every well-formed upload that has all columns of an audit, typed."""
    return parsed.where(~F.col("malformed") & (F.col("line_no") > 1) & (F.size(lacking_columns()) == 0)).select(
        "upload_id", "line_no", *[U.field(a).alias(a) for a in AUDIT_ATTRIBUTES],
        U.number_field(SCORE).alias(SCORE), U.number_field(LABEL).alias(LABEL))


def load_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per prediction of every usable file, ready to audit."""
    return over_all_files(spark, folder, prediction_rows)


def refusals(parsed: DataFrame) -> DataFrame:
    """Uploads that no audit can take: malformed, lacking a column, or not binary, in this order."""
    def odd(name: str) -> Column:
        value = U.number_field(name)
        return F.when(F.bool_or((F.col("line_no") > 1) & value.isNotNull() & ~value.isin(0.0, 1.0)), F.lit(name))

    files = parsed.groupBy("upload_id").agg(
        F.min("file_name").alias("file_name"), F.bool_or("malformed").alias("malformed"),
        F.min("header").alias("header"), F.array_compact(F.array(odd(SCORE), odd(LABEL))).alias("odd"))
    lacking = lacking_columns()
    reason = F.when(F.col("malformed"), "malformed").when(F.size(lacking) > 0, "missing_column") \
        .when(F.size("odd") > 0, "not_binary")
    columns = F.when(F.col("malformed"), F.array().cast("array<string>")).when(F.size(lacking) > 0, lacking) \
        .otherwise(F.col("odd"))
    return files.select("upload_id", "file_name", reason.alias("reason"), columns.alias("problem_columns")) \
        .where("reason IS NOT NULL")


def refused_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads left out of the per-upload audit, each with the reason."""
    return over_all_files(spark, folder, refusals)


def preview_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and the first five data rows of each well-formed upload."""
    parsed = parsed_uploads(spark, folder).where(
        ~F.col("malformed") & F.col("line_no").between(2, PREVIEW_ROWS + 1))
    return parsed.select("upload_id", "line_no", F.posexplode(F.arrays_zip("header", "fields")).alias("pos", "c")) \
        .select("upload_id", (F.col("line_no") - 1).alias("row_no"), (F.col("pos") + 1).cast("long")
                .alias("column_position"), F.col("c.header").alias("column_name"), F.col("c.fields").alias("value"))


def profile_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Per well-formed upload and column: missing values, distinct values, kind and role hint."""
    parsed = parsed_uploads(spark, folder)
    stats = U.data_cells(parsed).groupBy("upload_id", "column_position").agg(
        U.column_type(F.col("value")).alias("column_type"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("value").alias("n_unique"))
    lines = parsed.where(~F.col("malformed")).groupBy("upload_id").agg(
        (F.count(F.lit(1)) - 1).alias("lines"))
    cols = U.upload_columns(parsed).join(lines, "upload_id").join(
        stats, ["upload_id", "column_position"], "left")
    cols = cols.na.fill(0, ["missing", "n_unique"]).withColumn(
        "is_numeric", F.coalesce(F.col("column_type").isin("long", "double"), F.lit(True)))
    kind = (F.when(F.col("n_unique") <= 2, "binary")
            .when(F.col("is_numeric") & (F.col("n_unique") > 10), "numeric").otherwise("categorical"))
    pct = F.when(F.col("lines") > 0, F.bround(F.col("missing") * 100.0 / F.col("lines"), 2)).otherwise(F.lit(0.0))
    out = cols.withColumn("kind", kind).withColumn("rows", F.col("lines"))
    return out.select("upload_id", "column_name", F.col("missing").cast("long").alias("missing"),
                      pct.alias("missing_pct"), F.col("n_unique").cast("long").alias("n_unique"), "kind",
                      role_hint().alias("role_hint"))


def audit_each_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every upload of binary predictions on its own."""
    rows = prediction_rows(parsed_uploads(spark, folder))
    counts = finish_counts(binary_cells(rows, AUDIT_ATTRIBUTES, ["upload_id"]), ["upload_id"])
    return judge(counts, ["upload_id"]).bias_metrics.select(
        "upload_id", "attribute_name", "attribute_value", "group_size", "tp", "fp", "tn", "fn", "fpr", "fpr_disparity",
        "fairness_conclusion")


def paired_values(parsed: DataFrame, columns: DataFrame) -> DataFrame:
    """How often two values stand in one line, for each two of an upload's listed ``columns``."""
    listed = columns.groupBy("upload_id").agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_columns"))
    present = """filter(transform(_columns, c -> named_struct('name', c.column_name, 'value', fields[c.position - 1])),
        c -> c.value IS NOT NULL)"""
    pairs = """flatten(transform(_present, (a, i) -> transform(slice(_present, i + 2, size(_present)), b -> named_struct(
        'column_a', a.name, 'column_b', b.name, 'value_a', a.value, 'value_b', b.value))))"""
    return parsed.where("NOT malformed AND line_no > 1").join(listed, "upload_id") \
        .select("upload_id", F.expr(present).alias("_present")).select("upload_id", F.expr(f"inline({pairs})")) \
        .groupBy("upload_id", "column_a", "column_b", "value_a", "value_b").agg(F.count("*").alias("count"))


def every_upload_alert(parsed: DataFrame, min_group_size: int = 50) -> DataFrame:
    """The data alerts of every well-formed upload, each profiled as a dataset of its own.

    Which columns an upload has is data here, so any mix of files takes one plan. Headers may
    repeat a name: columns are told apart by their place, which goes in front of the name.
    """
    keys = ["upload_id"]
    placed = F.concat_ws(":", "column_position", "column_name").alias("column_name")
    values = written(U.data_cells(parsed).groupBy("upload_id", placed, "value").agg(F.count("*").alias("count")), "upload-values")
    info = U.upload_columns(parsed).select("upload_id", F.col("column_position").cast("long").alias("position"), placed,
                                           F.lit(False).alias("is_numeric"))
    counts = written(C.column_counts(values, info, keys), "upload-columns")
    v = cramers_v(paired_values(parsed, counts.where("categorical_like")), keys)
    place = {side: F.substring_index(f"column_{side}", ":", 1).cast("long").alias(f"pos_{side}") for side in "ab"}
    matrix = v.select("upload_id", "column_a", "column_b", F.bround("cramers_v", 3).alias("cramers_v"), *place.values())
    found = alerts.ordered(counts, C.top_values(values, counts, keys=keys), matrix, min_group_size, keys)
    names = {c: F.regexp_replace(c, "^[0-9]+:", "") for c in ("column_a", "column_b")}
    return found.withColumns(names)


def upload_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every data alert of every uploaded file, in reporting order."""
    return every_upload_alert(parsed_uploads(spark, folder))
