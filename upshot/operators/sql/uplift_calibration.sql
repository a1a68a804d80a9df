WITH @CLEAN@, @ALIGNED@
SELECT model, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean_score,
       avg(visit) FILTER (WHERE treatment = 1) - avg(visit) FILTER (WHERE treatment = 0) AS empirical_ate
FROM aligned GROUP BY model
