WITH @CLEAN@,
latest AS (SELECT unit_id, propensity FROM unit_propensities QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY estimated_at DESC) = 1),
joined AS (
    SELECT test_id, treatment AS t, visit AS y, CASE WHEN propensity > 0 AND propensity < 1 THEN propensity END AS e
    FROM clean LEFT JOIN latest USING (unit_id)),
arms AS (
    SELECT test_id, count(*) AS n_units, count(*) FILTER (e IS NULL) AS n_unusable, avg(t) FILTER (e IS NOT NULL) AS treated_share, avg(e) AS mean_propensity,
           min(e) FILTER (t = 1) AS min1, min(e) FILTER (t = 0) AS min0, max(e) FILTER (t = 1) AS max1, max(e) FILTER (t = 0) AS max0
    FROM joined GROUP BY test_id),
bounds AS (
    SELECT *, CASE WHEN min1 IS NOT NULL AND min0 IS NOT NULL THEN greatest(min1, min0) END AS low,
           CASE WHEN min1 IS NOT NULL AND min0 IS NOT NULL THEN least(max1, max0) END AS high
    FROM arms)
SELECT test_id, n_units, n_unusable, treated_share, mean_propensity, low, high,
       CASE WHEN low IS NOT NULL THEN count(*) FILTER (e < low OR e > high) END AS n_outside,
       sum(y / e) FILTER (t = 1 AND e BETWEEN low AND high) / sum(1 / e) FILTER (t = 1 AND e BETWEEN low AND high)
       - sum(y / (1 - e)) FILTER (t = 0 AND e BETWEEN low AND high) / sum(1 / (1 - e)) FILTER (t = 0 AND e BETWEEN low AND high) AS ate
FROM bounds JOIN joined USING (test_id)
GROUP BY test_id, n_units, n_unusable, treated_share, mean_propensity, low, high
