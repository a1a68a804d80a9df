WITH @CLEAN@,
a AS (SELECT CAST(count(*) FILTER (WHERE treatment = 1) AS BIGINT) AS n_treated,
             CAST(count(*) FILTER (WHERE treatment = 0) AS BIGINT) AS n_control,
             avg(visit) FILTER (WHERE treatment = 1) AS treated_rate,
             avg(visit) FILTER (WHERE treatment = 0) AS control_rate FROM clean)
SELECT n_treated, n_control, treated_rate, control_rate, treated_rate - control_rate AS ate FROM a
