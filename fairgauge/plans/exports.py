"""Exporting and presenting audit results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.functions.rates import DISPARITY_METRICS, PARITY_NAMES
from fairgauge.plans.cases import GROUP, model_audit
from fairgauge.session import scratch_dir
from fairgauge.sources.records import JSON_OPTIONS, finite_or_null, read_records, write_records

RECORD_COLUMNS = [*GROUP, "group_size", "tp", "fp", "tn", "fn", "fpr", "fnr", "fdr", "for", "fpr_disparity",
                  "fnr_disparity", "fdr_disparity", "for_disparity", "insufficient_sample", "fairness_conclusion"]

# What each rate measures, in Spanish.
RATE_WORDS = {
    "accuracy": "exactitud", "tpr": "sensibilidad", "tnr": "especificidad", "for": "omisiones falsas",
    "fdr": "hallazgos falsos", "fpr": "falsas alarmas", "fnr": "casos perdidos", "npv": "acierto en negativos",
    "precision": "acierto en positivos", "ppr": "parte de los positivos", "pprev": "positivos previstos",
    "prev": "positivos reales",
}
OTHER_WORDS = {
    "model_id": "Modelo", "class": "Clase", "score_threshold": "Umbral", "k": "Total de previstos positivos",
    "attribute_name": "Atributo", "attribute_value": "Grupo", "group_size": "Casos del grupo",
    "total_entities": "Casos en total", "pp": "Previstos positivos", "pn": "Previstos negativos",
    "tp": "Positivos acertados", "fp": "Positivos errados", "tn": "Negativos acertados", "fn": "Negativos errados",
    "group_label_pos": "Reales positivos", "group_label_neg": "Reales negativos",
    "insufficient_sample": "Muestra insuficiente", "fairness_conclusion": "Veredicto",
}


def display_names() -> dict[str, str]:
    """The Spanish name of every column that an audit returns, made of its kind and its rate."""
    names = dict(OTHER_WORDS)
    for rate, words in RATE_WORDS.items():
        names[rate] = f"{words.capitalize()} ({rate.upper()})"
    for rate in DISPARITY_METRICS:
        for column, kind in ((f"{rate}_disparity", "Disparidad"), (f"{rate}_ref_group_value", "Grupo de referencia"),
                             (f"{rate}_significance", "Significación"), (PARITY_NAMES[rate], "Paridad")):
            names[column] = f"{kind}: {RATE_WORDS[rate]}"
    return names


def translate(df: DataFrame) -> DataFrame:
    """Rename known result columns to their display names; values and other columns unchanged."""
    return df.withColumnsRenamed(display_names())


def translate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The binary audit's bias metrics under display names."""
    return translate(model_audit(spark, folder).bias_metrics.drop("_value_num"))


def export_audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit tables as JSON records, read the group rows back, and check each round trip."""
    result = model_audit(spark, folder)
    rows = finite_or_null(result.bias_metrics.select(*RECORD_COLUMNS))
    out = scratch_dir(spark, "audit-records")
    tables = {name: t.drop("_value_num") for name, t in result.tables().items()}
    paths = write_records(tables, out)
    back = read_records(spark, paths["bias_metrics"], rows.schema).select(*RECORD_COLUMNS)
    keys = GROUP
    same = None
    for c in RECORD_COLUMNS:
        if c in keys:
            continue
        eq = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        same = eq if same is None else same & eq
    joined = rows.alias("a").join(back.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left")
    return joined.select(*[F.col(f"a.{k}").alias(k) for k in keys],
                         F.to_json(F.struct(*[F.col(f"a.{c}").alias(c) for c in RECORD_COLUMNS]),
                                   JSON_OPTIONS).alias("record"),
                         F.coalesce(same, F.lit(False)).alias("round_trip_equal"))
