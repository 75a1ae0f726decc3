"""The fairness audit: six result tables from one pass over the input rows.

``audit_binary`` and ``audit_multiclass`` take a DataFrame with bound roles
(see ``bind_roles``) and return lazy DataFrames. ``audit`` is the front door: it
binds the roles, detects the task, validates the parameters and dispatches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairgauge.functions.rates import DISPARITY_METRICS, RATE_NAMES
from fairgauge.operators import reports
from fairgauge.operators.counts import (
    ORDER, binary_cells, finish_counts, multiclass_cells, multiclass_counts,
)
from fairgauge.operators.disparity import add_disparities
from fairgauge.operators.metrics import add_rates
from fairgauge.operators.reference import METHODS, unknown_choices
from fairgauge.operators.roles import LABEL, SCORE, bind_roles, detect_task, validate_binary
from fairgauge.operators.verdicts import (
    DEFAULT_MIN_GROUP_SIZE, DEFAULT_TOLERANCE, PARITY_ORDER, add_parities, check_tolerance,
    fairness_by_attribute, fairness_summary,
)

COUNT_COLUMNS = ["score_threshold", "k", "attribute_name", "attribute_value", "pp", "pn", "fp", "fn", "tn", "tp",
                 "group_label_pos", "group_label_neg", "group_size", "total_entities"]


class AuditResult:
    """Lazy result tables of one audit, keyed by the ``keys`` columns in front.

    Tables are built on first access, so asking for one table does not pay for
    planning the others.
    """

    def __init__(self, build: Callable[[str], DataFrame], keys: list[str], metadata: dict | None = None,
                 multiclass: bool = False):
        self._build = build
        self._tables: dict[str, DataFrame] = {}
        self.keys = keys
        self.metadata = metadata or {}
        self.multiclass = multiclass
        # Binary audits: keys left out because a score or label is not 0 or 1, with the smallest such values.
        self.rejected: DataFrame | None = None

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    group_counts = property(lambda self: self._get("group_counts"))
    group_metrics = property(lambda self: self._get("group_metrics"))
    group_metrics_for_plotting = property(lambda self: self._get("group_metrics_for_plotting"))
    bias_metrics = property(lambda self: self._get("bias_metrics"))
    fairness_summary = property(lambda self: self._get("fairness_summary"))
    fairness_by_attribute = property(lambda self: self._get("fairness_by_attribute"))
    fairness_overall = property(lambda self: self._get("fairness_overall") if self.multiclass else None)
    # Counts and rates side by side, before any reference is chosen.
    group_table = property(lambda self: self._get("group_table"))
    # Rows per value of each attribute, and per value and predicted or true outcome.
    attribute_values = property(lambda self: self._get("attribute_values"))
    outcome_distribution = property(lambda self: self._get("outcome_distribution"))

    def metric_chart(self, metric: str = "fpr", attribute: str | None = None) -> DataFrame:
        """The table behind a chart of one rate: a row per group with its scaled size and label."""
        return reports.metric_chart_table(self.group_metrics_for_plotting, self.keys, metric, attribute)

    def disparity_chart(self, metric: str = "fpr", attribute: str | None = None) -> DataFrame:
        """The table behind a chart of one disparity: a row per group with its order, area and reference flag."""
        return reports.disparity_chart_table(self.bias_metrics, self.keys, metric, attribute)

    def tables(self) -> dict[str, DataFrame]:
        names = ["group_counts", "group_metrics", "group_metrics_for_plotting", "bias_metrics",
                 "fairness_summary", "fairness_by_attribute"]
        if self.multiclass:
            names.append("fairness_overall")
        return {n: self._get(n) for n in names}

    def by_class(self, cls: str) -> dict[str, DataFrame]:
        """Per-class tables without the class column (multiclass audits only)."""
        if not self.multiclass:
            raise ValueError("not a multiclass audit")
        return {name: t.where(F.col("class") == cls).drop("class")
                for name, t in self.tables().items() if "class" in t.columns}


def _bias_columns(keys: Sequence[str], bias: DataFrame) -> list[str]:
    per_metric = []
    for m in DISPARITY_METRICS:
        for suffix in ("disparity", "ref_group_value", "significance"):
            if f"{m}_{suffix}" in bias.columns:
                per_metric.append(f"{m}_{suffix}")
    parities = [p for p in PARITY_ORDER if p in bias.columns]
    tail = ["insufficient_sample", *parities]
    if "fairness_conclusion" in bias.columns:
        tail.append("fairness_conclusion")
    return [*keys, *COUNT_COLUMNS, *RATE_NAMES, *per_metric, *tail]


def judge(counts: DataFrame, keys: Sequence[str], ref_method: str = "majority",
          ref_groups: Mapping[str, str] | None = None, fairness_threshold: float = DEFAULT_TOLERANCE,
          performance_metric: str = "fpr", min_group_size: int = DEFAULT_MIN_GROUP_SIZE,
          disparity_metrics: Sequence[str] = DISPARITY_METRICS, alpha: float = 0.05,
          significance: bool = True, zero_reference: str = "null") -> AuditResult:
    """Rates, disparities, verdicts and roll-ups from a group count table.

    ``best_performance`` gives every metric its own reference: the group with that
    metric's lowest value. ``performance_metric`` is recorded only.
    """
    keys = list(keys)
    outer = [k for k in keys if k != "class"]
    group_keys = [*keys, "attribute_name", "attribute_value"]
    counts = counts.withColumn("score_threshold", F.lit("binary 0/1"))
    made: dict[str, DataFrame] = {}

    def metrics() -> DataFrame:
        if "metrics" not in made:
            made["metrics"] = add_rates(counts, keys)
        return made["metrics"]

    def bias() -> DataFrame:
        if "bias" not in made:
            b = add_disparities(
                metrics(), keys, method=ref_method if ref_method != "best_performance" else "majority",
                choices=ref_groups, performance_metric=performance_metric, metrics=disparity_metrics,
                per_metric_reference=ref_method == "best_performance", alpha=alpha, significance=significance,
                zero_reference=zero_reference,
            )
            made["bias"] = add_parities(b, fairness_threshold, min_group_size)
        return made["bias"]

    def build(name: str) -> DataFrame:
        if name == "group_counts":
            return counts.select(*keys, *COUNT_COLUMNS, ORDER)
        if name == "group_table":
            return metrics()
        if name == "group_metrics":
            return metrics().select(*group_keys, *RATE_NAMES, ORDER)
        if name == "group_metrics_for_plotting":
            return metrics().select(*group_keys, *RATE_NAMES, "group_size", ORDER)
        if name == "bias_metrics":
            return bias().select(*_bias_columns(keys, bias()), ORDER)
        if name == "attribute_values":
            return counts.groupBy(*outer, "attribute_name", "attribute_value").agg(F.max("rows").alias("rows"))
        if name == "outcome_distribution":
            negative = "" if "class" in keys else ", 'predicted', '0', pn, 'actual', '0', group_label_neg"
            positive = "class" if "class" in keys else "'1'"
            return counts.select(*outer, "attribute_name", "attribute_value", F.expr(
                f"stack({2 if 'class' in keys else 4}, 'predicted', {positive}, pp, 'actual', {positive}, group_label_pos{negative})"
                " AS (kind, outcome_value, rows)")).where("rows > 0")
        if name == "fairness_by_attribute":
            return fairness_by_attribute(bias(), keys)
        if name == "fairness_summary":
            return fairness_summary(result.fairness_by_attribute, keys)
        if name == "fairness_overall":
            return result.fairness_summary.groupBy(*outer, "attribute_name").agg(
                F.when(F.bool_or(F.col("fairness_conclusion") == "Unfair"), "Unfair").otherwise("Fair")
                .alias("fairness_conclusion"),
                F.sort_array(F.collect_list(F.when(F.col("fairness_conclusion") == "Unfair", F.col("class"))))
                .alias("unfair_classes"),
            )
        raise KeyError(name)

    result = AuditResult(build, keys, multiclass="class" in keys)
    return result


def _validate(ref_method: str, fairness_threshold: float | None) -> float:
    if ref_method not in METHODS:
        raise ValueError(f"unknown reference method {ref_method!r}; expected one of {METHODS}")
    return check_tolerance(fairness_threshold)


def audit_binary(bound: DataFrame, protected: Sequence[str], keys: Sequence[str] = (),
                 ref_method: str = "majority", ref_groups: Mapping[str, str] | None = None,
                 fairness_threshold: float = DEFAULT_TOLERANCE, performance_metric: str = "fpr",
                 min_group_size: int = DEFAULT_MIN_GROUP_SIZE, check_references: bool = True,
                 **options) -> AuditResult:
    """Binary audit of a bound input; keys whose scores or labels are not all 0/1 are left out and listed in ``rejected``.

    With a custom reference, a chosen value that names no group raises ValueError
    (one small action on the group counts, which are cached for the later tables).
    """
    tolerance = _validate(ref_method, fairness_threshold)
    keys = list(keys)
    counts = finish_counts(binary_cells(bound, protected, keys), keys, only_valid=True)
    if ref_method == "custom" and ref_groups and check_references:
        counts = counts.cache()
        bad = unknown_choices(counts, keys, ref_groups).limit(20).collect()
        if bad:
            raise ValueError(f"reference values not found among the groups: {[r.asDict() for r in bad]}")
    result = judge(counts, keys, ref_method, ref_groups, tolerance, performance_metric, min_group_size, **options)
    result.rejected = validate_binary(bound, keys).where("NOT valid").drop("valid")
    result.metadata = {
        "task": "binary", "attributes": list(protected), "fairness_threshold": tolerance,
        "min_group_size": min_group_size, "ref_method": ref_method, "performance_metric": performance_metric,
    }
    return result


def audit_multiclass(bound: DataFrame, protected: Sequence[str], keys: Sequence[str] = (),
                     ref_method: str = "majority", ref_groups: Mapping[str, str] | None = None,
                     fairness_threshold: float = DEFAULT_TOLERANCE, performance_metric: str = "fpr",
                     min_group_size: int = DEFAULT_MIN_GROUP_SIZE, **options) -> AuditResult:
    """One-vs-rest audit for every class: the binary audit with ``class`` as one more key.

    ``bound`` holds ``score`` and ``label_value`` as class names (text). References
    are chosen per class. ``fairness_overall`` is Unfair for an attribute that is
    Unfair in any class.
    """
    tolerance = _validate(ref_method, fairness_threshold)
    keys = list(keys)
    counts = multiclass_counts(multiclass_cells(bound, protected, keys), keys)
    result = judge(counts, [*keys, "class"], ref_method, ref_groups, tolerance, performance_metric,
                   min_group_size, **options)
    result.metadata = {
        "task": "multiclass", "attributes": list(protected), "fairness_threshold": tolerance,
        "min_group_size": min_group_size, "ref_method": ref_method, "performance_metric": performance_metric,
    }
    return result


def bind_text_roles(df: DataFrame, protected: Sequence[str], score: str = SCORE, label: str = LABEL,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Bind roles for a multiclass audit: classes stay text, as stored."""
    from fairgauge.operators.roles import check_columns, quoted
    check_columns(df, [*keep, *protected, score, label])
    return df.select(*[quoted(k) for k in keep], *[quoted(p) for p in protected],
                     quoted(score).cast("string").alias(SCORE), quoted(label).cast("string").alias(LABEL))


def audit(df: DataFrame, protected: Sequence[str], score_col: str = SCORE, label_col: str = LABEL,
          ref_method: str = "majority", ref_groups: Mapping[str, str] | None = None,
          fairness_threshold: float | None = DEFAULT_TOLERANCE, performance_metric: str = "fpr",
          min_group_size: int = DEFAULT_MIN_GROUP_SIZE, max_classes: int = 100, **options) -> AuditResult:
    """Detect the task and run the binary or the multiclass audit of one dataset.

    Detection is one bounded action: at most ``max_classes + 1`` distinct values
    reach the driver.
    """
    tolerance = _validate(ref_method, fairness_threshold)
    task = detect_task(df, score=score_col, label=label_col, max_classes=max_classes).collect()
    if not task:
        raise ValueError("no non-null scores or labels to audit")
    info = task[0]
    if info["status"] != "ok":
        raise ValueError(f"more than {max_classes} classes: a score must be a class, not a probability")
    if info["task"] == "binary":
        result = audit_binary(bind_roles(df, protected, score_col, label_col), protected, (),
                              ref_method, ref_groups, tolerance, performance_metric, min_group_size, **options)
    else:
        bound = bind_text_roles(df, protected, score_col, label_col)
        result = audit_multiclass(bound, protected, (), ref_method, ref_groups, tolerance,
                                  performance_metric, min_group_size, **options)
        result.metadata["classes"] = list(info["classes"])
    return result
