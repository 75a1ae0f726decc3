"""SQL that states what the coverage jobs return, for DuckDB over the same tables."""

AUDIT_COVERAGE_SQL = """
WITH c AS (
    SELECT model_id, race, sex, age_cat, CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
           CAST(label_value AS DOUBLE) AS label
    FROM scored_cases),
bad AS (
    SELECT model_id, list_sort(list(v))[1:10] AS found
    FROM (SELECT DISTINCT model_id, v FROM (SELECT model_id, unnest([score, label]) AS v FROM c)
          WHERE v NOT IN (0, 1))
    GROUP BY model_id),
g AS (
    SELECT model_id, a.n AS attribute_name, a.v AS attribute_value, score, label
    FROM (SELECT model_id, score, label,
                 unnest([{'n': 'race', 'v': race}, {'n': 'sex', 'v': sex}, {'n': 'age_cat', 'v': age_cat}]) AS a
          FROM c))
SELECT g.model_id, attribute_name, attribute_value,
       CASE WHEN any_value(found) IS NULL THEN 'audited' ELSE 'rejected' END AS status,
       count(*) AS rows, count(*) - count(score) AS missing_score, count(*) - count(label) AS missing_label,
       CASE WHEN attribute_value IS NULL OR any_value(found) IS NOT NULL THEN 0
            ELSE count(*) FILTER (score IS NOT NULL AND label IS NOT NULL) END AS judged,
       judged / count(*) AS coverage, coalesce(any_value(found), []) AS smallest_invalid
FROM g LEFT JOIN bad ON g.model_id = bad.model_id
GROUP BY g.model_id, attribute_name, attribute_value
"""

REJECTED_CUSTOM_MODELS_SQL = """
WITH c AS (
    SELECT model_id, race, sex, age_cat,
           coalesce(isnan(score) OR score IN (0, 1), true) AND coalesce(label_value IN (0, 1), true) AS fine
    FROM scored_cases),
v AS (
    SELECT model_id, list_sort(list_distinct(list(race))) AS race, list_sort(list_distinct(list(sex))) AS sex,
           list_sort(list_distinct(list(age_cat))) AS age_cat
    FROM c GROUP BY model_id HAVING bool_and(fine)),
chosen AS (
    SELECT r.model_id, attribute_name, reference_value,
           CASE attribute_name WHEN 'race' THEN race WHEN 'sex' THEN sex ELSE age_cat END AS valid_values
    FROM reference_choices r JOIN v ON r.model_id = v.model_id
    WHERE attribute_name IN ('race', 'sex', 'age_cat'))
SELECT * FROM chosen WHERE NOT list_contains(valid_values, reference_value)
"""

QUARANTINED_OUTCOMES_SQL = """
SELECT case_id, observed_at, label_value, source FROM case_outcomes
WHERE case_id NOT IN (SELECT case_id FROM scored_cases)
"""
