WITH @CLEAN@, @ALIGNED@,
ranked AS (
    SELECT *, (10 * (row_number() OVER (PARTITION BY model ORDER BY score DESC, unit_id) - 1)) // count(*) OVER (PARTITION BY model) + 1 AS decile
    FROM aligned)
SELECT model, decile::INT AS decile, count(*) AS n, count(*) FILTER (treatment = 1) AS n_treated, avg(score) AS mean_score,
       avg(visit) FILTER (treatment = 1) - avg(visit) FILTER (treatment = 0) AS uplift
FROM ranked GROUP BY ALL
