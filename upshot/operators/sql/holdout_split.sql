WITH @CLEAN@,
u AS (SELECT unit_id, CAST(concat('0x', substr(md5(concat('holdout42:', CAST(unit_id AS VARCHAR))), 1, 13)) AS BIGINT) / 4503599627370496e0 AS u FROM clean),
r AS (SELECT unit_id, row_number() OVER (ORDER BY u, unit_id) AS rk, count(*) OVER () AS n FROM u)
SELECT unit_id, CASE WHEN rk <= ceil(0.2e0 * n) THEN 'test' ELSE 'train' END AS split FROM r
