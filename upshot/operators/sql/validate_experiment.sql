SELECT *, n_null = 0 AND n_invalid = 0 AS ok FROM (
SELECT 'treatment' AS column_name, 'treatment' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE treatment IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE treatment IS NOT NULL AND treatment NOT IN (0, 1)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'visit' AS column_name, 'outcome' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE visit IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE visit IS NOT NULL AND visit NOT IN (0, 1)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'conversion' AS column_name, 'secondary_outcome' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE conversion IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE conversion IS NOT NULL AND conversion NOT IN (0, 1)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f0' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f0 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f0 IS NOT NULL AND isnan(f0)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f1' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f1 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f1 IS NOT NULL AND isnan(f1)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f2' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f2 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f2 IS NOT NULL AND isnan(f2)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f3' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f3 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f3 IS NOT NULL AND isnan(f3)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f4' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f4 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f4 IS NOT NULL AND isnan(f4)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f5' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f5 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f5 IS NOT NULL AND isnan(f5)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f6' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f6 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f6 IS NOT NULL AND isnan(f6)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f7' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f7 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f7 IS NOT NULL AND isnan(f7)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f8' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f8 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f8 IS NOT NULL AND isnan(f8)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f9' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f9 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f9 IS NOT NULL AND isnan(f9)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f10' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f10 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f10 IS NOT NULL AND isnan(f10)) AS BIGINT) AS n_invalid FROM trials
UNION ALL
SELECT 'f11' AS column_name, 'feature' AS role, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE f11 IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE f11 IS NOT NULL AND isnan(f11)) AS BIGINT) AS n_invalid FROM trials
)
