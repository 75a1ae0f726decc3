"""DuckDB SQL stating what the loan-application profile queries return, used as test oracles.

``CELLS`` casts every column to text the way Spark does (timestamps without
trailing zeros, doubles in Java's notation), and the CTEs after it build the
value counts ``vc``, column counts ``cc`` and pair counts of categorical-like
columns.
"""

# Column name, DuckDB kind of loan_applications, in table order.
COLUMNS = [
    ("application_id", "long"), ("applied_at", "timestamp"), ("comuna", "text"), ("nse", "text"),
    ("region", "text"), ("genero", "text"), ("edad", "long"), ("fecha_nacimiento", "text"), ("ingreso", "double"),
    ("monto_solicitado", "double"), ("plazo_meses", "long"), ("canal", "text"), ("origen", "text"),
    ("ejecutivo_id", "long"), ("score", "double"), ("aprobado", "long"), ("pago_ok", "long"),
]


def java_double_text(x: str) -> str:
    """SQL text of a double as Java prints it: plain from 1e-3 up to 1e7, else d.dddE<n>."""
    t = f"CAST(abs({x}) AS VARCHAR)"
    digits = f"rtrim(ltrim(replace({t}, '.', ''), '0'), '0')"
    big_exp = f"(strpos({t}, '.') - 2)"
    small_exp = f"(-(length(substr({t}, 3)) - length(ltrim(substr({t}, 3), '0')) + 1))"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || "
           f"CAST(CASE WHEN abs({x}) >= 1 THEN {big_exp} ELSE {small_exp} END AS VARCHAR)")
    return (f"CASE WHEN isnan({x}) THEN NULL WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) "
            f"THEN CAST({x} AS VARCHAR) ELSE {sci} END")


def _text(name: str, kind: str) -> str:
    if kind == "timestamp":
        return (f"regexp_replace(regexp_replace(strftime({name}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '')")
    if kind == "double":
        return java_double_text(name)
    return f"CAST({name} AS VARCHAR)"


CELLS = "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{n}' AS column_name, {_text(n, k)} AS value, "
    f"{'true' if k in ('long', 'double') else 'false'} AS is_numeric FROM loan_applications"
    for i, (n, k) in enumerate(COLUMNS))

BASE = f"""
WITH cells AS ({CELLS}),
vc AS (SELECT position, column_name, is_numeric, value, CAST(count(*) AS BIGINT) AS cnt FROM cells GROUP BY ALL),
cc0 AS (
  SELECT position, column_name, is_numeric, CAST(sum(cnt) AS BIGINT) AS rows,
         CAST(coalesce(sum(cnt) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS missing,
         CAST(count(value) AS BIGINT) AS n_unique,
         sum(cnt) FILTER (WHERE value IS NOT NULL) AS nn
  FROM vc GROUP BY ALL),
ent AS (
  SELECT v.column_name,
         -sum((CAST(v.cnt AS DOUBLE) / c.nn) * ln(CAST(v.cnt AS DOUBLE) / c.nn)) / ln(c.n_unique) AS ev
  FROM vc v JOIN cc0 c USING (column_name) WHERE v.value IS NOT NULL AND c.n_unique BETWEEN 2 AND 50 GROUP BY v.column_name, c.n_unique),
cc AS (
  SELECT c.*, round_even(CAST(missing AS DOUBLE) * 100 / rows, 2) AS missing_pct,
         CASE WHEN n_unique <= 2 THEN 'binary' WHEN is_numeric AND n_unique > 10 THEN 'numeric'
              ELSE 'categorical' END AS kind,
         n_unique BETWEEN 2 AND 50 AS categorical_like, e.ev
  FROM cc0 c LEFT JOIN ent e USING (column_name)),
rk AS (
  SELECT v.*, CAST(row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS BIGINT) AS rank
  FROM vc v WHERE value IS NOT NULL),
top AS (
  SELECT r.column_name, r.rank, r.value, r.cnt, round_even(CAST(r.cnt AS DOUBLE) * 100 / c.rows, 2) AS pct
  FROM rk r JOIN cc c USING (column_name) WHERE r.rank <= 12)
"""

PROFILE_LOAN_APPLICATIONS_SQL = BASE + """
SELECT column_name, missing, missing_pct, n_unique, kind, categorical_like, round_even(ev, 3) AS evenness,
       CASE WHEN ev >= 0.85 THEN 'equilibrada' WHEN ev >= 0.6 THEN 'moderada'
            WHEN ev IS NOT NULL THEN 'desbalanceada' END AS balance_label,
       CASE WHEN CAST(n_unique AS DOUBLE) / rows > 0.5 AND n_unique > 20 THEN 'id'
            WHEN regexp_matches(lower(column_name),
                 'score|pred|prob|riesgo|resultado|label|target|real|clase|y_true|outcome') THEN 'outcome'
            WHEN kind = 'binary' AND is_numeric THEN 'outcome'
            WHEN kind = 'binary' THEN 'protected' WHEN kind = 'categorical' THEN 'protected'
            ELSE 'feature' END AS role_hint
FROM cc"""

DATASET_SUMMARY_SQL = BASE + """
SELECT max(rows) AS n_rows, CAST(count(*) AS BIGINT) AS n_cols, CAST(sum(missing) AS BIGINT) AS missing_cells,
       round_even(CAST(sum(missing) AS DOUBLE) * 100 / greatest(1, max(rows) * count(*)), 2) AS missing_cells_pct
FROM cc"""

TOP_VALUES_SQL = BASE + """
SELECT column_name, rank, value, cnt AS count, pct, false AS is_aggregate FROM top
UNION ALL
SELECT c.column_name, CAST(13 AS BIGINT), 'Otros', CAST(c.rows - c.missing - t.s AS BIGINT),
       round_even(CAST(c.rows - c.missing - t.s AS DOUBLE) * 100 / c.rows, 2), true
FROM cc c JOIN (SELECT column_name, sum(cnt) AS s FROM top GROUP BY 1) t USING (column_name)
WHERE c.n_unique > 12"""

ALERT_MISSING_SQL = BASE + """
SELECT column_name, CASE WHEN missing_pct >= 20 THEN 'critical' ELSE 'warning' END AS level, missing_pct
FROM cc WHERE missing_pct >= 5"""

ALERT_CONSTANT_SQL = BASE + "SELECT column_name, 'warning' AS level, n_unique FROM cc WHERE n_unique <= 1"

ALERT_HIGH_CARDINALITY_SQL = BASE + """
SELECT column_name, 'info' AS level, n_unique FROM cc WHERE CAST(n_unique AS DOUBLE) / rows > 0.5 AND n_unique > 20"""

ALERT_IMBALANCE_SQL = BASE + """
SELECT t.column_name, 'warning' AS level, t.value AS top_value, t.pct AS top_pct
FROM top t JOIN cc c USING (column_name) WHERE t.rank = 1 AND c.categorical_like AND t.pct >= 90"""

ALERT_SMALL_GROUP_SQL = BASE + """
SELECT t.column_name, 'warning' AS level, CAST(count(*) AS BIGINT) AS n_small,
       list(t.value ORDER BY t.rank)[1:5] AS named, list(t.cnt ORDER BY t.rank)[1:5] AS named_counts
FROM top t JOIN cc c USING (column_name) WHERE c.categorical_like AND t.cnt < 50 GROUP BY 1"""

SMALL_GROUP_ALL_VALUES_SQL = BASE + """
SELECT r.column_name, r.value, r.cnt AS count, r.rank
FROM rk r JOIN cc c USING (column_name) WHERE c.categorical_like AND r.cnt < 50"""

NUMERIC_STATS_SQL = BASE + """
, num AS (SELECT column_name FROM cc WHERE kind = 'numeric'),
nv AS (
  SELECT 'application_id' AS column_name, CAST(application_id AS DOUBLE) AS v FROM loan_applications UNION ALL
  SELECT 'edad', CAST(edad AS DOUBLE) FROM loan_applications UNION ALL
  SELECT 'ingreso', CASE WHEN isnan(ingreso) THEN NULL ELSE ingreso END FROM loan_applications UNION ALL
  SELECT 'monto_solicitado', CASE WHEN isnan(monto_solicitado) THEN NULL ELSE monto_solicitado END
    FROM loan_applications UNION ALL
  SELECT 'plazo_meses', CAST(plazo_meses AS DOUBLE) FROM loan_applications UNION ALL
  SELECT 'ejecutivo_id', CAST(ejecutivo_id AS DOUBLE) FROM loan_applications UNION ALL
  SELECT 'score', CASE WHEN isnan(score) THEN NULL ELSE score END FROM loan_applications UNION ALL
  SELECT 'aprobado', CAST(aprobado AS DOUBLE) FROM loan_applications UNION ALL
  SELECT 'pago_ok', CAST(pago_ok AS DOUBLE) FROM loan_applications)
SELECT column_name, CAST(count(v) AS BIGINT) AS n_non_null, min(v) AS min, max(v) AS max, avg(v) AS mean,
       stddev_pop(v) AS std, median(v) AS median
FROM nv WHERE column_name IN (SELECT column_name FROM num) AND v IS NOT NULL GROUP BY 1"""

HISTOGRAM_SQL = NUMERIC_STATS_SQL.split("SELECT column_name, CAST(count(v)")[0] + """
, b AS (
  SELECT column_name, count(v) AS n, min(v) AS lo, max(v) AS hi,
         CAST(least(20, greatest(5, ceil(sqrt(count(v))))) AS BIGINT) AS bins
  FROM nv WHERE column_name IN (SELECT column_name FROM num) AND v IS NOT NULL GROUP BY 1),
bb AS (SELECT *, (hi - lo) / bins AS step FROM b),
placed AS (
  SELECT nv.column_name, CAST(len(list_filter(range(1, bins), lambda i: lo + i * step <= v)) AS BIGINT) AS bin
  FROM nv JOIN bb USING (column_name) WHERE v IS NOT NULL),
grid AS (SELECT column_name, lo, step, unnest(range(0, bins)) AS bin FROM bb),
cnt AS (SELECT column_name, bin, count(*) AS c FROM placed GROUP BY 1, 2)
SELECT g.column_name, CAST(g.bin AS BIGINT) AS bin, round_even(lo + g.bin * step, 4) AS x0,
       round_even(lo + g.bin * step + step, 4) AS x1, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN cnt USING (column_name, bin)"""


def _pairs_cte(pairs: list[tuple[str, str]]) -> str:
    kinds = dict(COLUMNS)
    return "\nUNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_text(a, kinds[a])} AS value_a, {_text(b, kinds[b])} AS value_b "
        f"FROM loan_applications" for a, b in pairs)


def _v_sql(pairs: list[tuple[str, str]]) -> str:
    return f"""
WITH p AS ({_pairs_cte(pairs)}),
pc AS (SELECT column_a, column_b, value_a, value_b, count(*) AS o FROM p
       WHERE value_a IS NOT NULL AND value_b IS NOT NULL GROUP BY ALL),
m AS (SELECT *, sum(o) OVER (PARTITION BY column_a, column_b, value_a) AS r_m,
             sum(o) OVER (PARTITION BY column_a, column_b, value_b) AS c_m FROM pc),
s AS (SELECT column_a, column_b, CAST(sum(o) AS DOUBLE) AS n, CAST(count(DISTINCT value_a) AS DOUBLE) AS r,
             CAST(count(DISTINCT value_b) AS DOUBLE) AS k, sum(CAST(o AS DOUBLE) * o / (CAST(r_m AS DOUBLE) * c_m)) AS q
      FROM m GROUP BY 1, 2),
f AS (SELECT *, greatest(0, n * (q - 1) / n - (k - 1) * (r - 1) / (n - 1)) AS phi2,
             least(r - (r - 1) * (r - 1) / (n - 1) - 1, k - (k - 1) * (k - 1) / (n - 1) - 1) AS den FROM s)
SELECT column_a, column_b, CAST(n AS BIGINT) AS n,
       CASE WHEN r < 2 OR k < 2 OR n < 2 OR den <= 0 THEN 0.0 ELSE least(1.0, sqrt(phi2 / den)) END AS cramers_v
FROM f"""


CRAMERS_V_SQL = _v_sql([("comuna", "nse"), ("comuna", "region"), ("nse", "region"), ("genero", "canal"),
                        ("genero", "aprobado"), ("plazo_meses", "aprobado")])

OUTCOME_SHARE_BY_GROUP_SQL = """
WITH p AS (
  SELECT 'genero' AS column_name, genero AS value, aprobado FROM loan_applications UNION ALL
  SELECT 'region', region, aprobado FROM loan_applications UNION ALL
  SELECT 'nse', nse, aprobado FROM loan_applications UNION ALL
  SELECT 'comuna', comuna, aprobado FROM loan_applications),
c AS (SELECT column_name, value, aprobado AS outcome, CAST(count(*) AS BIGINT) AS rows FROM p
      WHERE value IS NOT NULL AND aprobado IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(rows AS DOUBLE) * 100 / sum(rows) OVER (PARTITION BY column_name, value) AS share_pct FROM c"""
