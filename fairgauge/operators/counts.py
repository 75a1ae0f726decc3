"""Confusion counts per protected group: the one pass over input rows.

Each input row is expanded once per attribute (an ``Expand`` node), and the
counts are summed with partial aggregation before the shuffle, so the exchange
carries at most one row per group per map task however skewed the groups are.
Everything after this module works on the small per-group table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairgauge.operators.roles import LABEL, SCORE, is_numeric, quoted

GROUP_KEYS = ["attribute_name", "attribute_value"]
ORDER = "_value_num"
INVALID = "_invalid"


def _attribute_struct(df: DataFrame, name: str) -> Column:
    num = quoted(name).cast("double") if is_numeric(df, name) else F.lit(None).cast("double")
    return F.struct(quoted(name).cast("string").alias("value"), num.alias("num")).alias(name)


def long_groups(df: DataFrame, attributes: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Unpivot the attributes into (attribute_name, attribute_value, _value_num) rows.

    ``_value_num`` is the value as a number when the source column is numeric; it
    makes ties break on the value's natural order (2 before 10). Null values are kept.
    """
    carry = list(carry)
    if not attributes:
        raise ValueError("at least one protected attribute is required")
    wide = df.select(*[quoted(c) for c in carry], *[_attribute_struct(df, a) for a in attributes])
    return (
        wide.unpivot(carry, [quoted(a) for a in attributes], "attribute_name", "_v")
        .select(*carry, "attribute_name", F.col("_v.value").alias("attribute_value"), F.col("_v.num").alias(ORDER))
    )


def binary_cells(df: DataFrame, attributes: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per key, attribute and value (null value included): tp, fp, tn, fn, rows and bad values.

    ``df`` must hold the roles bound by ``bind_roles`` (double ``score`` and
    ``label_value``). A row with a null score or label falls in no cell but still
    counts in ``rows``; ``_invalid`` counts score and label values other than 0 and 1.
    """
    keys = list(keys)
    s, l = F.col(SCORE), F.col(LABEL)
    bad = (s.isNotNull() & ~s.isin(0.0, 1.0)).cast("long") + (l.isNotNull() & ~l.isin(0.0, 1.0)).cast("long")
    return (
        long_groups(df, attributes, [*keys, SCORE, LABEL])
        .groupBy(*keys, "attribute_name", "attribute_value", ORDER)
        .agg(
            F.count_if((s == 1.0) & (l == 1.0)).alias("tp"),
            F.count_if((s == 1.0) & (l == 0.0)).alias("fp"),
            F.count_if((s == 0.0) & (l == 0.0)).alias("tn"),
            F.count_if((s == 0.0) & (l == 1.0)).alias("fn"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(bad).alias(INVALID),
        )
    )


def finish_counts(cells: DataFrame, keys: Sequence[str] = (), only_valid: bool = True,
                  valid_by: Sequence[str] | None = None) -> DataFrame:
    """Margins, group size and total rows; drop the null-value groups.

    ``total_entities`` is the sum of ``rows`` over all values of an attribute,
    the null value included, so it equals the key's input rows without a second
    scan. With ``only_valid`` the keys whose scores or labels hold anything but 0
    and 1 are dropped; ``valid_by`` judges validity over a coarser key (a model
    across all its months, say).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "attribute_name")
    wv = w if valid_by is None else Window.partitionBy(*valid_by)
    out = cells.select(
        "*",
        F.sum("rows").over(w).alias("total_entities"),
        F.sum(INVALID).over(wv).alias("_key_invalid"),
    ).where(F.col("attribute_value").isNotNull())
    if only_valid:
        out = out.where(F.col("_key_invalid") == 0)
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    return out.select(
        *keys, *GROUP_KEYS, ORDER,
        "tp", "fp", "tn", "fn",
        (tp + fp).alias("pp"),
        (tn + fn).alias("pn"),
        (tp + fp).alias("k"),
        (tp + fn).alias("group_label_pos"),
        (tn + fp).alias("group_label_neg"),
        (tp + fp + tn + fn).alias("group_size"),
        F.col("total_entities"),
        "rows",
    )


def group_counts(df: DataFrame, attributes: Sequence[str], keys: Sequence[str] = (),
                 only_valid: bool = True) -> DataFrame:
    """Confusion counts with margins for every group of a bound binary input."""
    return finish_counts(binary_cells(df, attributes, keys), keys, only_valid)


def multiclass_cells(df: DataFrame, attributes: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One-vs-rest counts for every class of every key, from one pass.

    ``df`` holds ``score`` and ``label_value`` as text (the class names). Each row
    feeds the margins of its predicted and its true class and the diagonal when
    they agree; the four cells of class c follow from those margins:
    tp = diagonal, fp = predicted - tp, fn = actual - tp, tn = rows - tp - fp - fn.
    No row is copied per class, so the cost does not grow with the class count.
    A null score or label counts as "not this class", so every row of a group
    counts in its size.
    """
    keys = list(keys)
    s, l = F.col(SCORE), F.col(LABEL)
    items = F.array(
        F.struct(s.alias("cls"), F.lit(1).alias("is_pred"), F.lit(0).alias("is_true"),
                 F.when(s == l, 1).otherwise(0).alias("diag"), F.when(s != l, 1).otherwise(0).alias("miss"),
                 F.lit(1).alias("row")),
        F.struct(l.alias("cls"), F.lit(0).alias("is_pred"), F.lit(1).alias("is_true"),
                 F.lit(0).alias("diag"), F.lit(0).alias("miss"), F.lit(0).alias("row")),
    )
    marg = (
        long_groups(df, attributes, [*keys, SCORE, LABEL])
        .select(*keys, *GROUP_KEYS, ORDER, F.inline(items))
        .groupBy(*keys, *GROUP_KEYS, ORDER, "cls")
        .agg(
            F.sum("is_pred").cast("long").alias("n_pred"),
            F.sum("is_true").cast("long").alias("n_true"),
            F.sum("diag").cast("long").alias("n_diag"),
            F.sum("miss").cast("long").alias("n_miss"),
            F.sum("row").cast("long").alias("n_rows"),
        )
    )
    return marg


def margin_tasks(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``binary``, whether its classes are at most two and all numerically 0 or 1."""
    return cells.groupBy(*keys).agg(
        ((F.count_distinct("cls") <= 2)
         & F.coalesce(F.bool_and(F.coalesce(F.col("cls").try_cast("double").isin(0.0, 1.0), F.col("cls").isNull())),
                      F.lit(True))).alias("binary"))


def binary_counts(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Confusion counts of binary keys from their class margins; a row lacking score or label is in no cell."""
    value = F.col("cls").try_cast("double")

    def total(cls: float, column: str) -> Column:
        return F.coalesce(F.sum(F.when(value == cls, F.col(column))), F.lit(0)).alias(
            {(1.0, "n_diag"): "tp", (1.0, "n_miss"): "fp", (0.0, "n_diag"): "tn", (0.0, "n_miss"): "fn"}[cls, column])

    sums = cells.groupBy(*keys, *GROUP_KEYS, ORDER).agg(
        total(1.0, "n_diag"), total(1.0, "n_miss"), total(0.0, "n_diag"), total(0.0, "n_miss"),
        F.sum("n_rows").alias("rows"), F.sum(F.lit(0)).alias(INVALID))
    return finish_counts(sums, keys)


def multiclass_counts(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Expand class margins into per-class confusion counts for every group.

    Every group is paired with every class of its key by an equi-join on the key,
    whose output is exactly the result's rows (groups x classes of that key).
    ``total_entities`` counts all rows of the key, null attribute values included.
    """
    keys = list(keys)
    join_keys = keys or ["_one"]
    if not keys:
        cells = cells.withColumn("_one", F.lit(0))
    # Three branches read the margins; persisting them (groups x classes rows) keeps
    # the input to a single scan.
    cells = cells.persist()
    groups = (
        cells.groupBy(*join_keys, *GROUP_KEYS, ORDER).agg(F.sum("n_rows").alias("group_size"))
        .withColumn("total_entities", F.sum("group_size").over(Window.partitionBy(*join_keys, "attribute_name")))
        .where(F.col("attribute_value").isNotNull())
    )
    classes = cells.where(F.col("cls").isNotNull()).select(*join_keys, F.col("cls").alias("class")).distinct()
    marg = cells.where(F.col("cls").isNotNull() & F.col("attribute_value").isNotNull()) \
        .select(*join_keys, *GROUP_KEYS, F.col("cls").alias("class"), "n_pred", "n_true", "n_diag")
    full = (
        groups.join(classes, join_keys, "inner")
        .join(marg, [*join_keys, *GROUP_KEYS, "class"], "left")
        .na.fill(0, ["n_pred", "n_true", "n_diag"])
    )
    tp = F.col("n_diag")
    fp = F.col("n_pred") - tp
    fn = F.col("n_true") - tp
    tn = F.col("group_size") - F.col("n_pred") - F.col("n_true") + tp
    return full.select(
        *keys, "class", *GROUP_KEYS, ORDER,
        tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"),
        F.col("n_pred").alias("pp"),
        (F.col("group_size") - F.col("n_pred")).alias("pn"),
        F.col("n_pred").alias("k"),
        F.col("n_true").alias("group_label_pos"),
        (F.col("group_size") - F.col("n_true")).alias("group_label_neg"),
        "group_size", "total_entities",
        F.col("group_size").alias("rows"),
    )
