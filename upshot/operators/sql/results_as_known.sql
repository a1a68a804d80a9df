-- Each test's effect from the records loaded before every Monday.
WITH bounds AS (
  SELECT test_id, date_trunc('week', min(loaded_at)) + INTERVAL 7 DAY AS a, date_trunc('week', max(loaded_at)) + INTERVAL 7 DAY AS b
  FROM trials GROUP BY test_id
), weeks AS (
  SELECT DISTINCT unnest(generate_series(CAST((SELECT min(a) FROM bounds) AS TIMESTAMP), CAST((SELECT max(b) FROM bounds) AS TIMESTAMP), INTERVAL 7 DAY)) AS as_of
), known AS (
  SELECT w.as_of, t.* FROM weeks w JOIN trials t ON t.loaded_at < w.as_of
  QUALIFY row_number() OVER (PARTITION BY w.as_of, t.unit_id ORDER BY t.loaded_at DESC) = 1
), valid AS (
  SELECT as_of, test_id, treatment, visit FROM known WHERE @VALID@
), counts AS (
  SELECT as_of, test_id, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0,
         avg(visit) FILTER (WHERE treatment = 1) - avg(visit) FILTER (WHERE treatment = 0) AS ate
  FROM valid GROUP BY ALL
)
SELECT b.test_id, w.as_of, coalesce(n1, 0) AS n_treated, coalesce(n0, 0) AS n_control, ate
FROM bounds b JOIN weeks w ON w.as_of BETWEEN b.a AND b.b LEFT JOIN counts c ON c.test_id = b.test_id AND c.as_of = w.as_of
