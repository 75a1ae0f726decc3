"""DuckDB SQL stating what the multiclass audit queries return, used as test oracles.

``BASE`` binarizes every row once per class of its model (the manual one-vs-rest
reading), then counts per class and group and picks the majority reference.
"""

BASE = """
WITH src AS (SELECT * FROM class_predictions),
cls AS (
  SELECT DISTINCT model_id, c AS class FROM (
    SELECT model_id, score AS c FROM src UNION ALL SELECT model_id, label_value FROM src) WHERE c IS NOT NULL),
bin AS (
  SELECT src.*, cls.class,
         CASE WHEN score IS NOT DISTINCT FROM cls.class THEN 1 ELSE 0 END AS s,
         CASE WHEN label_value IS NOT DISTINCT FROM cls.class THEN 1 ELSE 0 END AS l
  FROM src JOIN cls USING (model_id)),
lng AS (
  SELECT model_id, class, 'genero' AS attribute_name, genero AS attribute_value, s, l FROM bin UNION ALL
  SELECT model_id, class, 'region', region, s, l FROM bin UNION ALL
  SELECT model_id, class, 'tramo_edad', tramo_edad, s, l FROM bin),
g AS (
  SELECT model_id, class, attribute_name, attribute_value,
         CAST(count_if(coalesce(s = 1 AND l = 1, false)) AS BIGINT) AS tp, CAST(count_if(coalesce(s = 1 AND l = 0, false)) AS BIGINT) AS fp,
         CAST(count_if(coalesce(s = 0 AND l = 0, false)) AS BIGINT) AS tn, CAST(count_if(coalesce(s = 0 AND l = 1, false)) AS BIGINT) AS fn
  FROM lng WHERE attribute_value IS NOT NULL GROUP BY 1, 2, 3, 4),
m AS (
  SELECT *, tp + fp + tn + fn AS group_size,
         CAST(fp AS DOUBLE) / NULLIF(fp + tn, 0) AS fpr, CAST(fn AS DOUBLE) / NULLIF(fn + tp, 0) AS fnr,
         CAST(fp AS DOUBLE) / NULLIF(fp + tp, 0) AS fdr, CAST(fn AS DOUBLE) / NULLIF(fn + tn, 0) AS "for",
         CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS tpr, CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS "precision"
  FROM g),
ref AS (
  SELECT model_id, class, attribute_name, arg_min(m, struct_pack(a := -group_size, b := attribute_value)) AS r
  FROM m GROUP BY 1, 2, 3),
d AS (
  SELECT m.*, m.fpr / NULLIF(r.fpr, 0) AS fpr_disparity, m.fnr / NULLIF(r.fnr, 0) AS fnr_disparity,
         m.fdr / NULLIF(r.fdr, 0) AS fdr_disparity, m."for" / NULLIF(r."for", 0) AS for_disparity
  FROM m JOIN ref USING (model_id, class, attribute_name)),
j AS (
  SELECT *, CASE WHEN coalesce(fpr_disparity < 0.8 OR fpr_disparity > 1.25, false)
                   OR coalesce(fnr_disparity < 0.8 OR fnr_disparity > 1.25, false)
                   OR coalesce(fdr_disparity < 0.8 OR fdr_disparity > 1.25, false)
                   OR coalesce(for_disparity < 0.8 OR for_disparity > 1.25, false)
                 THEN 'Unfair' ELSE 'Fair' END AS fairness_conclusion,
         bool_and(group_size < 50) OVER (PARTITION BY model_id, class, attribute_name) AS all_small
  FROM d)
"""

MULTICLASS_GROUP_METRICS_SQL = BASE + """
SELECT model_id, class, attribute_name, attribute_value, tp, fp, tn, fn, group_size, tpr, fpr, "precision" FROM m"""

AUDIT_MULTICLASS_MODELS_SQL = BASE + """
SELECT model_id, class, attribute_name, attribute_value, group_size, tp, fp, tn, fn, fpr, fpr_disparity,
       fairness_conclusion FROM j"""

FAIRNESS_OVERALL_SQL = BASE + """
, pc AS (
  SELECT model_id, class, attribute_name, bool_or(fairness_conclusion = 'Unfair') AS u
  FROM j WHERE all_small OR group_size >= 50 GROUP BY 1, 2, 3)
SELECT model_id, attribute_name, CASE WHEN bool_or(u) THEN 'Unfair' ELSE 'Fair' END AS fairness_conclusion,
       coalesce(list(class ORDER BY class) FILTER (WHERE u), []) AS unfair_classes
FROM pc GROUP BY 1, 2"""

BINARIZE_ONE_VS_REST_SQL = BASE + """
SELECT prediction_id, model_id, class, CAST(s AS BIGINT) AS score_bin, CAST(l AS BIGINT) AS label_bin FROM bin"""

RECALCULATE_MULTICLASS_FAIRNESS_SQL = BASE.replace("0.8", "0.6666666666666666").replace("1.25", "1.5") \
    .replace("group_size < 50", "group_size < 100") + """
SELECT model_id, class, attribute_name,
       CASE WHEN bool_or(fairness_conclusion = 'Unfair') THEN 'Unfair' ELSE 'Fair' END AS fairness_conclusion
FROM j WHERE all_small OR group_size >= 100 GROUP BY 1, 2, 3"""
