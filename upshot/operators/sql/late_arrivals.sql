WITH d AS (
  SELECT test_id, (epoch_us(loaded_at) - epoch_us(exposed_at)) / 86400000000e0 AS delay FROM trials),
p AS (SELECT test_id, count(*) AS n, count(*) FILTER (WHERE delay > 3) AS late, avg(delay) AS mean_d, max(delay) AS max_d
      FROM d GROUP BY test_id)
SELECT t.test_id, CAST(coalesce(p.n, 0) AS BIGINT) AS n_records, CAST(coalesce(p.late, 0) AS BIGINT) AS n_late,
       CASE WHEN coalesce(p.n, 0) = 0 THEN NULL ELSE coalesce(p.late, 0)::DOUBLE / p.n END AS late_share,
       p.mean_d AS mean_delay_days, p.max_d AS max_delay_days
FROM tests t LEFT JOIN p ON p.test_id = t.test_id
