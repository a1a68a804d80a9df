WITH @CLEAN@,
long AS (
  SELECT 'conversion' AS column_name, conversion AS value FROM clean
  UNION ALL SELECT 'visit', visit FROM clean
  UNION ALL SELECT 'treatment', treatment FROM clean)
SELECT column_name, CAST(value AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS count,
       100e0 * count(*) / (SELECT count(*) FROM clean) AS pct
FROM long GROUP BY column_name, value
