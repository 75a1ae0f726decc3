"""Current rows per case and the merge of late-arriving true outcomes.

Both are one shuffle on the case key with partial aggregation; a case holds a
handful of rows, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairgauge.functions.rates import nan_to_null


def _score_rank(score: str) -> Column:
    # A larger score wins a tie; null (and NaN) lowest.
    return F.coalesce(nan_to_null(F.col(score)), F.lit(float("-inf")))


def current_rows(cases: DataFrame, key: str = "case_id", loaded: str = "loaded_at", score: str = "score",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the latest load time; among different rows that tie, the larger score.

    Exact repeats collapse to one row. Remaining ties break on the other columns
    so the choice never depends on the order rows arrive in.
    """
    cols = list(columns) if columns is not None else cases.columns
    others = [c for c in cols if c not in (key, loaded, score)]
    order = F.struct(F.col(loaded), _score_rank(score), *[F.col(c) for c in others])
    row = F.struct(*[F.col(c) for c in cols if c != key])
    picked = cases.groupBy(key).agg(F.max_by(row, order).alias("_r"))
    return picked.select(key, *[F.col("_r")[c].alias(c) for c in cols if c != key])


def latest_outcomes(outcomes: DataFrame, key: str = "case_id", observed: str = "observed_at",
                    label: str = "label_value") -> DataFrame:
    """Per key, the latest non-null outcome; an outcome of 1 wins a tie."""
    known = outcomes.where(F.col(label).isNotNull())
    return known.groupBy(key).agg(
        F.max_by(F.struct(F.col(label).alias("label"), F.col(observed).alias("observed_at")),
                 F.struct(F.col(observed), F.col(label))).alias("_o")
    ).select(key, F.col("_o.label").alias("outcome_label"), F.col("_o.observed_at").alias("outcome_observed_at"))


def merge_outcomes(current: DataFrame, outcomes: DataFrame, key: str = "case_id",
                   label: str = "label_value") -> tuple[DataFrame, DataFrame]:
    """Upsert outcomes into the current case rows.

    Returns the merged rows (``label_source`` 'outcome' or 'original', and the
    outcome's observation time for later upserts) and the quarantine of outcomes
    whose case is unknown. The merge keeps the latest outcome, so merging the same
    outcomes again, in any order or split in batches, gives the same rows.
    """
    latest = latest_outcomes(outcomes, key, label=label)
    merged = current.join(latest, key, "left").select(
        *[F.col(c) for c in current.columns if c != label],
        F.coalesce(F.col("outcome_label"), F.col(label)).cast("long").alias(label),
        F.when(F.col("outcome_label").isNotNull(), "outcome").otherwise("original").alias("label_source"),
        F.col("outcome_observed_at"),
    )
    quarantine = outcomes.join(current.select(key), key, "left_anti").withColumn(
        "reason", F.lit("unknown case"))
    return merged, quarantine


def upsert_outcomes(merged: DataFrame, new_outcomes: DataFrame, original: DataFrame, key: str = "case_id",
                    label: str = "label_value") -> DataFrame:
    """Apply a further batch of outcomes to an earlier merge result.

    ``original`` holds each case's own label (the label before any outcome). The
    earlier merge's outcome competes with the new batch by observation time, so
    the result equals merging all outcomes at once.
    """
    previous = merged.where(F.col("label_source") == "outcome").select(
        key, F.col("outcome_observed_at").alias("observed_at"), F.col(label))
    pool = previous.unionByName(new_outcomes.select(key, "observed_at", label))
    base = merged.drop("label_source", "outcome_observed_at", label).join(original.select(key, label), key)
    return merge_outcomes(base, pool, key, label)[0]
