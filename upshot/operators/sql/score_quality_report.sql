WITH @CLEAN@, @ALIGNED@
SELECT s.model, CAST(sum(s.n_rows) AS BIGINT) AS n_rows, CAST(sum(s.n_rows - 1) AS BIGINT) AS n_superseded,
       CAST(count(*) FILTER (WHERE s.score IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE s.score IS NOT NULL AND isnan(s.score)) AS BIGINT) AS n_nan,
       CAST(count(*) FILTER (WHERE c.unit_id IS NULL) AS BIGINT) AS n_unknown,
       CAST(count(*) FILTER (WHERE c.unit_id IS NOT NULL AND s.score IS NOT NULL AND NOT isnan(s.score)) AS BIGINT) AS n_usable
FROM cur_scores s LEFT JOIN clean c ON c.unit_id = s.unit_id
GROUP BY s.model
