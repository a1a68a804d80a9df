WITH @CLEAN@
SELECT outcome, negatives, positives,
       CASE WHEN positives = 0 THEN NULL ELSE negatives::DOUBLE / positives END AS weight
FROM (
  SELECT 'visit' AS outcome, CAST(count(*) FILTER (WHERE visit = 0) AS BIGINT) AS negatives,
         CAST(count(*) FILTER (WHERE visit = 1) AS BIGINT) AS positives FROM clean
  UNION ALL
  SELECT 'conversion', CAST(count(*) FILTER (WHERE conversion = 0) AS BIGINT),
         CAST(count(*) FILTER (WHERE conversion = 1) AS BIGINT) FROM clean)
