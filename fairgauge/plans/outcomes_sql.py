"""DuckDB SQL stating what the current-row, late-outcome and monthly audit jobs return."""

from fairgauge.plans.cases_sql import BASE

# The current row of each case: latest load, then the larger score (null lowest), then the
# other columns in table order, largest first with nulls lowest.
_CURRENT = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC,
               coalesce(CASE WHEN isnan(score) THEN NULL ELSE score END, -1e308) DESC,
               entity_id DESC NULLS LAST, model_id DESC NULLS LAST, scored_at DESC NULLS LAST,
               race DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST, age_cat DESC NULLS LAST,
               priors_count DESC NULLS LAST, decile_score DESC NULLS LAST, district DESC NULLS LAST,
               label_value DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM scored_cases) WHERE rn = 1),
lo AS (
  SELECT case_id, arg_max(label_value, struct_pack(a := observed_at, b := label_value)) AS outcome
  FROM case_outcomes WHERE label_value IS NOT NULL GROUP BY 1),
merged AS (
  SELECT cur.case_id, model_id, entity_id, loaded_at, score, coalesce(lo.outcome, cur.label_value) AS label_value,
         CASE WHEN lo.outcome IS NOT NULL THEN 'outcome' ELSE 'original' END AS label_source,
         race, sex, age_cat
  FROM cur LEFT JOIN lo USING (case_id))
"""

MERGE_LATE_OUTCOMES_SQL = "WITH " + _CURRENT + """
SELECT case_id, model_id, entity_id, loaded_at, score, CAST(label_value AS BIGINT) AS label_value, label_source
FROM merged"""

_AUDIT_COLUMNS = """
SELECT model_id, attribute_name, attribute_value, group_size, tp, fp, tn, fn, fpr, fpr_disparity, fairness_conclusion
FROM j"""

AUDIT_LATEST_SCORE_PER_CASE_SQL = BASE.replace("FROM scored_cases),\nvalid", "FROM cur),\nvalid").replace(
    "WITH src AS (", "WITH " + _CURRENT + ", src AS (") + _AUDIT_COLUMNS

AUDIT_WITH_LATE_OUTCOMES_SQL = BASE.replace("FROM scored_cases),\nvalid", "FROM merged),\nvalid").replace(
    "WITH src AS (", "WITH " + _CURRENT + ", src AS (") + _AUDIT_COLUMNS

LATE_LOAD_IMPACT_SQL = """
WITH src AS (
  SELECT model_id, race, sex, age_cat, loaded_at > scored_at + INTERVAL 30 DAY AS late,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS s, CAST(label_value AS DOUBLE) AS l
  FROM scored_cases),
valid AS (
  SELECT model_id FROM src GROUP BY model_id
  HAVING count_if(coalesce(s NOT IN (0, 1), false)) + count_if(coalesce(l NOT IN (0, 1), false)) = 0),
lng AS (
  SELECT model_id, 'race' AS attribute_name, race AS attribute_value, s, l, late FROM src UNION ALL
  SELECT model_id, 'sex', sex, s, l, late FROM src UNION ALL
  SELECT model_id, 'age_cat', age_cat, s, l, late FROM src),
g AS (
  SELECT model_id, attribute_name, attribute_value,
         count_if(coalesce(s = 1 AND l = 0, false)) AS fp, count_if(coalesce(s = 0 AND l = 0, false)) AS tn,
         count_if(coalesce(s = 1 AND l = 0 AND NOT late, false)) AS fp_on,
         count_if(coalesce(s = 0 AND l = 0 AND NOT late, false)) AS tn_on,
         CAST(count_if(late) AS BIGINT) AS late_rows
  FROM lng WHERE attribute_value IS NOT NULL AND model_id IN (SELECT model_id FROM valid) GROUP BY 1, 2, 3)
SELECT model_id, attribute_name, attribute_value, late_rows,
       CAST(fp_on AS DOUBLE) / NULLIF(fp_on + tn_on, 0) AS fpr_on_time, CAST(fp AS DOUBLE) / NULLIF(fp + tn, 0) AS fpr_all,
       CAST(fp AS DOUBLE) / NULLIF(fp + tn, 0) - CAST(fp_on AS DOUBLE) / NULLIF(fp_on + tn_on, 0) AS delta
FROM g"""
