"""Column roles: bind the prediction and outcome columns, validate and detect the task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fairgauge.functions.rates import nan_to_null

SCORE = "score"
LABEL = "label_value"


def is_numeric(df: DataFrame, name: str) -> bool:
    """True when the column has an integer, floating or decimal type."""
    return isinstance(df.schema[name].dataType, NumericType)


def quoted(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def check_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")


def bind_roles(df: DataFrame, protected: Sequence[str], score: str = SCORE, label: str = LABEL,
               keep: Sequence[str] = ()) -> DataFrame:
    """Keep the protected columns and name the prediction and outcome columns.

    The prediction becomes ``score`` and the outcome ``label_value``, both as doubles
    with NaN and unparseable values turned into null. Protected columns keep their
    values exactly as stored. ``keep`` names extra columns carried unchanged in front.
    """
    if not protected:
        raise ValueError("at least one protected attribute is required")
    check_columns(df, [*keep, *protected, score, label])
    clash = [p for p in protected if p in (SCORE, LABEL)]
    if clash:
        raise ValueError(f"protected attributes may not be named {clash}; rename them first")
    return df.select(
        *[quoted(k) for k in keep],
        *[quoted(p) for p in protected],
        nan_to_null(quoted(score).try_cast("double")).alias(SCORE),
        nan_to_null(quoted(label).try_cast("double")).alias(LABEL),
    )


def validate_binary(df: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] = (SCORE, LABEL),
                    show: int = 10) -> DataFrame:
    """Per key and checked column: how many values are not 0 or 1, and the smallest of them.

    Nulls and NaN are ignored. ``smallest_invalid`` holds at most ``show`` distinct
    offending values in ascending order. One scan counts the distinct offending values, with
    all other rows as one; totals and smallest values both come from these counts.
    """
    keys = list(keys)
    long_form = df.select(
        *[F.col(k) for k in keys],
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), nan_to_null(quoted(c).try_cast("double")).alias("v"))
            for c in columns
        ])).alias("cell"),
    ).select(*keys, "cell.column_name", F.when(~F.col("cell.v").isin(0.0, 1.0), F.col("cell.v")).alias("v"))
    counted = long_form.groupBy(*keys, "column_name", "v").agg(F.count(F.lit(1)).alias("rows"))
    totals = counted.groupBy(*keys, "column_name").agg(F.sum(F.when(F.col("v").isNull(), 0).otherwise(F.col("rows"))).alias("n_invalid"))
    w = Window.partitionBy(*keys, "column_name").orderBy(F.col("v").asc_nulls_last())
    smallest = (
        counted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= show)
        .groupBy(*keys, "column_name")
        .agg(F.sort_array(F.collect_list("v")).alias("smallest_invalid"))
    )
    return (
        totals.join(smallest, [*keys, "column_name"], "left")
        .select(
            *keys, "column_name", "n_invalid",
            F.coalesce("smallest_invalid", F.array().cast("array<double>")).alias("smallest_invalid"),
            (F.col("n_invalid") == 0).alias("valid"),
        )
    )


def detect_task(df: DataFrame, keys: Sequence[str] = (), score: str = SCORE, label: str = LABEL,
                common_type: str | None = None, max_classes: int = 100) -> DataFrame:
    """Per key: the task (binary or multiclass) and the sorted class list.

    Classes are the distinct non-null values of the label and the score together,
    cast to one common type (``common_type``; by default double when both columns
    are numeric, else string) and then to text. A key is binary when it has at most
    two classes and all are numerically 0 or 1. Keys with more than ``max_classes``
    classes get status ``too_many_classes`` and null classes; at most
    ``max_classes + 1`` classes per key ever leave a map task. A key whose values are all
    null has no classes and counts as binary.
    """
    user_keys = list(keys)
    keys = user_keys or ["_one"]
    if not user_keys:
        df = df.withColumn("_one", F.lit(0))
    if common_type is None:
        common_type = "double" if is_numeric(df, score) and is_numeric(df, label) else "string"

    def norm(c: Column) -> Column:
        c = c.try_cast(common_type)
        if common_type == "double":
            c = nan_to_null(c)
        return c.cast("string")

    values = df.select(*keys, F.explode(F.array(norm(quoted(score)), norm(quoted(label)))).alias("cls")) \
        .distinct()
    w = Window.partitionBy(*keys).orderBy("cls")
    limited = values.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_classes + 2)
    listed = limited.groupBy(*keys).agg(F.sort_array(F.collect_list("cls")).alias("_classes"))
    counted = values.groupBy(*keys).agg(F.count("cls").alias("_n"))
    per_key = listed.join(counted, keys, "inner")
    binary = (F.col("_n") <= 2) & F.forall("_classes", lambda c: c.try_cast("double").isin(0.0, 1.0))
    too_many = F.col("_n") > max_classes
    return per_key.select(
        *user_keys,
        F.when(binary, "binary").otherwise("multiclass").alias("task"),
        F.when(~too_many, F.col("_classes")).alias("classes"),
        F.col("_n").cast("long").alias("n_classes"),
        F.when(too_many, "too_many_classes").otherwise("ok").alias("status"),
    )


def class_values(df: DataFrame, score: str = SCORE, label: str = LABEL, common_type: str = "string") -> DataFrame:
    """Score and label cast to one common type and then to text, NaN as null."""
    def norm(c: Column) -> Column:
        c = c.try_cast(common_type)
        if common_type == "double":
            c = nan_to_null(c)
        return c.cast("string")
    return df.withColumns({score: norm(quoted(score)), label: norm(quoted(label))})


def attribute_values(df: DataFrame, attributes: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values of each attribute, as text, with their row counts."""
    keys = list(keys)
    long_form = df.select(*keys, *[quoted(a).cast("string").alias(a) for a in attributes]) \
        .unpivot(keys, [quoted(a) for a in attributes], "attribute_name", "attribute_value")
    return long_form.where(F.col("attribute_value").isNotNull()) \
        .groupBy(*keys, "attribute_name", "attribute_value").agg(F.count(F.lit(1)).alias("rows"))
