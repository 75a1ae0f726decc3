"""DuckDB SQL stating what the scored-case audit queries return, used as test oracles.

Each constant is a complete query over the tables registered as views under their
names. They share ``BASE``: per model with only 0/1 scores and labels, the group
counts ``g``, the rates ``m`` and the majority reference ``ref``.
"""

BASE = """
WITH src AS (
  SELECT case_id, model_id, race, sex, age_cat,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS s, CAST(label_value AS DOUBLE) AS l
  FROM scored_cases),
valid AS (
  SELECT model_id FROM src GROUP BY model_id
  HAVING count_if(s IS NOT NULL AND s NOT IN (0, 1)) + count_if(l IS NOT NULL AND l NOT IN (0, 1)) = 0),
lng AS (
  SELECT model_id, 'race' AS attribute_name, race AS attribute_value, s, l FROM src UNION ALL
  SELECT model_id, 'sex', sex, s, l FROM src UNION ALL
  SELECT model_id, 'age_cat', age_cat, s, l FROM src),
tot AS (SELECT model_id, CAST(count(*) AS BIGINT) AS total_entities FROM src GROUP BY 1),
g AS (
  SELECT model_id, attribute_name, attribute_value,
         CAST(count_if(coalesce(s = 1 AND l = 1, false)) AS BIGINT) AS tp, CAST(count_if(coalesce(s = 1 AND l = 0, false)) AS BIGINT) AS fp,
         CAST(count_if(coalesce(s = 0 AND l = 0, false)) AS BIGINT) AS tn, CAST(count_if(coalesce(s = 0 AND l = 1, false)) AS BIGINT) AS fn
  FROM lng WHERE attribute_value IS NOT NULL AND model_id IN (SELECT model_id FROM valid)
  GROUP BY 1, 2, 3),
m AS (
  SELECT *, tp + fp + tn + fn AS group_size, tp + fp AS pp, tn + fn AS pn,
         CAST(tp + tn AS DOUBLE) / NULLIF(tp + fp + tn + fn, 0) AS accuracy,
         CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS tpr, CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0) AS tnr,
         CAST(fn AS DOUBLE) / NULLIF(tn + fn, 0) AS "for", CAST(fp AS DOUBLE) / NULLIF(tp + fp, 0) AS fdr,
         CAST(fp AS DOUBLE) / NULLIF(fp + tn, 0) AS fpr, CAST(fn AS DOUBLE) / NULLIF(fn + tp, 0) AS fnr,
         CAST(tn AS DOUBLE) / NULLIF(tn + fn, 0) AS npv, CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS "precision",
         CAST(tp + fp AS DOUBLE) / NULLIF(tp + fp + tn + fn, 0) AS pprev,
         CAST(tp + fn AS DOUBLE) / NULLIF(tp + fp + tn + fn, 0) AS prev,
         CAST(tp + fp AS DOUBLE)
           / NULLIF(CAST(sum(tp + fp) OVER (PARTITION BY model_id, attribute_name) AS DOUBLE), 0) AS ppr
  FROM g),
ref AS (
  SELECT model_id, attribute_name,
         arg_min(m, struct_pack(a := -group_size, b := attribute_value)) AS r
  FROM m GROUP BY 1, 2),
d AS (
  SELECT m.*, r.attribute_value AS ref_value,
         m.ppr / NULLIF(r.ppr, 0) AS ppr_disparity, m.pprev / NULLIF(r.pprev, 0) AS pprev_disparity,
         m."precision" / NULLIF(r."precision", 0) AS precision_disparity,
         m.fdr / NULLIF(r.fdr, 0) AS fdr_disparity, m."for" / NULLIF(r."for", 0) AS for_disparity,
         m.fpr / NULLIF(r.fpr, 0) AS fpr_disparity, m.fnr / NULLIF(r.fnr, 0) AS fnr_disparity,
         m.tpr / NULLIF(r.tpr, 0) AS tpr_disparity, m.tnr / NULLIF(r.tnr, 0) AS tnr_disparity,
         m.npv / NULLIF(r.npv, 0) AS npv_disparity,
         r.fp AS ref_fp, r.tn AS ref_tn, r.fn AS ref_fn, r.tp AS ref_tp, r.pp AS ref_pp, r.pn AS ref_pn
  FROM m JOIN ref USING (model_id, attribute_name)),
v AS (
  SELECT *,
    CASE WHEN ppr_disparity IS NULL OR ppr_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS statistical_parity,
    CASE WHEN pprev_disparity IS NULL OR pprev_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS impact_parity,
    CASE WHEN fdr_disparity IS NULL OR fdr_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS fdr_parity,
    CASE WHEN for_disparity IS NULL OR for_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS for_parity,
    CASE WHEN fpr_disparity IS NULL OR fpr_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS fpr_parity,
    CASE WHEN fnr_disparity IS NULL OR fnr_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS fnr_parity,
    CASE WHEN tpr_disparity IS NULL OR tpr_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS tpr_parity,
    CASE WHEN tnr_disparity IS NULL OR tnr_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS tnr_parity,
    CASE WHEN npv_disparity IS NULL OR npv_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS npv_parity,
    CASE WHEN precision_disparity IS NULL OR precision_disparity BETWEEN 0.8 AND 1.25 THEN 'Fair' ELSE 'Unfair' END AS precision_parity,
    group_size < 50 AS insufficient_sample
  FROM d),
j AS (
  SELECT *,
    CASE WHEN 'Unfair' IN (fpr_parity, fnr_parity, fdr_parity, for_parity) THEN 'Unfair' ELSE 'Fair' END
      AS fairness_conclusion,
    bool_and(group_size < 50) OVER (PARTITION BY model_id, attribute_name) AS all_small
  FROM v),
kept AS (SELECT * FROM j WHERE all_small OR group_size >= 50)
"""

CONFUSION_COUNTS_SQL = BASE + "SELECT model_id, attribute_name, attribute_value, tp, fp, tn, fn FROM g"

GROUP_COUNTS_SQL = BASE + """
SELECT model_id, attribute_name, attribute_value, tp, fp, tn, fn, pp, pn, pp AS k, tp + fn AS group_label_pos,
       tn + fp AS group_label_neg, group_size, total_entities
FROM m JOIN tot USING (model_id)"""

GROUP_METRICS_SQL = BASE + """
SELECT model_id, attribute_name, attribute_value, group_size, accuracy, tpr, tnr, "for", fdr, fpr, fnr, npv,
       "precision", ppr, pprev, prev FROM m"""

PREDICTED_POSITIVE_SHARE_SQL = BASE + """
SELECT model_id, attribute_name, attribute_value, pp,
       CAST(sum(pp) OVER (PARTITION BY model_id, attribute_name) AS BIGINT) AS attribute_pp, ppr FROM m"""

AUDIT_BINARY_MODELS_SQL = BASE + """
SELECT model_id, attribute_name, attribute_value, group_size, tp, fp, tn, fn, fpr, fnr, fdr, "for",
       fpr_disparity, fnr_disparity, fdr_disparity, for_disparity, insufficient_sample, fairness_conclusion
FROM j"""

REFERENCE_MAJORITY_SQL = BASE + """
SELECT model_id, attribute_name, r.attribute_value AS ref_value, r.group_size AS ref_group_size FROM ref"""

REFERENCE_MINORITY_SQL = BASE + """
SELECT model_id, attribute_name, arg_min(attribute_value, struct_pack(a := group_size, b := attribute_value))
       AS ref_value, min(group_size) AS ref_group_size
FROM m GROUP BY 1, 2"""

REFERENCE_BEST_METRIC_SQL = BASE + """
SELECT model_id, attribute_name,
       coalesce(arg_min(attribute_value, struct_pack(a := fpr, b := attribute_value)) FILTER (WHERE fpr IS NOT NULL),
                arg_min(attribute_value, struct_pack(a := -group_size, b := attribute_value))) AS ref_value,
       min(fpr) AS ref_fpr
FROM m GROUP BY 1, 2"""

DISPARITY_MAJORITY_SQL = BASE + """
SELECT model_id, attribute_name, attribute_value, ref_value, ppr_disparity, pprev_disparity, precision_disparity,
       fdr_disparity, for_disparity, fpr_disparity, fnr_disparity, tpr_disparity, tnr_disparity, npv_disparity
FROM d"""

_CHI2 = ("CASE WHEN {a} + {b} > 0 AND {c} + {d} > 0 AND {a} + {c} > 0 AND {b} + {d} > 0 THEN "
         "CAST({a} + {b} + {c} + {d} AS DOUBLE) * pow(greatest(abs(CAST({a} AS DOUBLE) * {d} - CAST({b} AS DOUBLE) * {c})"
         " - CAST({a} + {b} + {c} + {d} AS DOUBLE) / 2, 0), 2) / (CAST({a} + {b} AS DOUBLE) * ({c} + {d}) * ({a} + {c}) "
         "* ({b} + {d})) END")


def _chi2(a: str, b: str) -> str:
    return _CHI2.format(a=a, b=b, c="ref_" + a, d="ref_" + b)


DISPARITY_SIGNIFICANCE_SQL = BASE + f"""
SELECT model_id, attribute_name, attribute_value, {_chi2('fp', 'tn')} AS fpr_chi2,
       ({_chi2('fp', 'tn')}) > 3.841458820694 AS fpr_significance,
       ({_chi2('fn', 'tp')}) > 3.841458820694 AS fnr_significance,
       ({_chi2('fp', 'tp')}) > 3.841458820694 AS fdr_significance,
       ({_chi2('fn', 'tn')}) > 3.841458820694 AS for_significance,
       ({_chi2('pp', 'pn')}) > 3.841458820694 AS ppr_significance
FROM d"""

GROUP_VERDICTS_SQL = BASE + """
SELECT model_id, attribute_name, attribute_value, group_size, insufficient_sample, statistical_parity,
       impact_parity, fdr_parity, for_parity, fpr_parity, fnr_parity, tpr_parity, tnr_parity, npv_parity,
       precision_parity, fairness_conclusion
FROM j"""

RELIABLE_GROUPS_SQL = BASE + """
SELECT model_id, attribute_name, attribute_value, group_size, all_small FROM kept"""


def _rollup(col: str) -> str:
    return f"CASE WHEN bool_or({col} = 'Unfair') THEN 'Unfair' ELSE 'Fair' END AS {col}"


FAIRNESS_BY_ATTRIBUTE_SQL = BASE + "SELECT model_id, attribute_name, " + ", ".join(_rollup(c) for c in [
    "statistical_parity", "impact_parity", "fdr_parity", "for_parity", "fpr_parity", "fnr_parity", "tpr_parity",
    "tnr_parity", "npv_parity", "precision_parity", "fairness_conclusion"]) + " FROM kept GROUP BY 1, 2"

FAIRNESS_SUMMARY_SQL = BASE + "SELECT model_id, attribute_name, " + _rollup("fairness_conclusion") + \
    " FROM kept GROUP BY 1, 2"

MODEL_FAIRNESS_SQL = BASE + """
, pa AS (
  SELECT model_id, attribute_name,
         bool_or('Unfair' IN (statistical_parity, impact_parity, fdr_parity, for_parity, fpr_parity, fnr_parity,
                              tpr_parity, tnr_parity, npv_parity, precision_parity)) AS u
  FROM kept GROUP BY 1, 2)
SELECT model_id, CASE WHEN bool_or(u) THEN 'Unfair' ELSE 'Fair' END AS model_conclusion,
       CAST(count_if(u) AS BIGINT) AS unfair_attributes
FROM pa GROUP BY 1"""

TOLERANCE_SWEEP_SQL = BASE + """
, t AS (SELECT unnest([1.1, 1.25, 1.5, 2.0, 3.0]::DOUBLE[]) AS tolerance)
SELECT model_id, attribute_name, tolerance,
       CASE WHEN bool_or(coalesce(fpr_disparity < 1 / tolerance OR fpr_disparity > tolerance, false)
                      OR coalesce(fnr_disparity < 1 / tolerance OR fnr_disparity > tolerance, false)
                      OR coalesce(fdr_disparity < 1 / tolerance OR fdr_disparity > tolerance, false)
                      OR coalesce(for_disparity < 1 / tolerance OR for_disparity > tolerance, false))
            THEN 'Unfair' ELSE 'Fair' END AS fairness_conclusion
FROM kept, t GROUP BY 1, 2, 3"""

BIND_ROLES_SQL = """
SELECT case_id, model_id, race, sex, age_cat, CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
       CAST(label_value AS DOUBLE) AS label_value
FROM scored_cases"""

ATTRIBUTE_VALUES_SQL = """
SELECT model_id, attribute_name, attribute_value, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT model_id, 'race' AS attribute_name, race AS attribute_value FROM scored_cases UNION ALL
  SELECT model_id, 'sex', sex FROM scored_cases UNION ALL
  SELECT model_id, 'age_cat', age_cat FROM scored_cases)
WHERE attribute_value IS NOT NULL GROUP BY 1, 2, 3"""

OUTCOME_DISTRIBUTION_SQL = BASE + """
, k AS (
  SELECT model_id, attribute_name, attribute_value, 'predicted' AS kind, s AS outcome_value FROM lng UNION ALL
  SELECT model_id, attribute_name, attribute_value, 'actual', l FROM lng)
SELECT model_id, attribute_name, attribute_value, kind, outcome_value, CAST(count(*) AS BIGINT) AS rows
FROM k WHERE attribute_value IS NOT NULL AND outcome_value IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

SMALL_INTERSECTIONS_SQL = """
WITH r AS (SELECT DISTINCT model_id, race FROM scored_cases WHERE race IS NOT NULL),
     s AS (SELECT DISTINCT model_id, sex FROM scored_cases WHERE sex IS NOT NULL),
     c AS (SELECT model_id, race, sex, count(*) AS n FROM scored_cases
           WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY 1, 2, 3)
SELECT model_id, race, sex, CAST(coalesce(n, 0) AS BIGINT) AS rows
FROM r JOIN s USING (model_id) LEFT JOIN c USING (model_id, race, sex)
WHERE coalesce(n, 0) < 50"""

VALIDATE_BINARY_SQL = """
WITH v AS (
  SELECT model_id, 'score' AS column_name, CASE WHEN isnan(score) THEN NULL ELSE score END AS v FROM scored_cases
  UNION ALL SELECT model_id, 'label_value', CAST(label_value AS DOUBLE) FROM scored_cases),
b AS (SELECT DISTINCT model_id, column_name, v FROM v WHERE v IS NOT NULL AND v NOT IN (0, 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id, column_name ORDER BY v) AS rn FROM b)
SELECT model_id, column_name,
       CAST(count_if(v IS NOT NULL AND v NOT IN (0, 1)) AS BIGINT) AS n_invalid,
       coalesce((SELECT list(r.v ORDER BY r.v) FROM r WHERE r.model_id = v.model_id
                 AND r.column_name = v.column_name AND rn <= 10), []::DOUBLE[]) AS smallest_invalid,
       count_if(v IS NOT NULL AND v NOT IN (0, 1)) = 0 AS valid
FROM v GROUP BY 1, 2"""
