WITH cnt AS (SELECT check_date, task_name, count(*) AS n FROM checks GROUP BY check_date, task_name),
mx AS (SELECT check_date, max(n) AS m FROM cnt GROUP BY check_date)
SELECT cnt.check_date AS day, nullif(regexp_extract(cnt.task_name, '^([^_]+)', 1), '') AS task
FROM cnt JOIN mx ON mx.check_date = cnt.check_date WHERE cnt.n = mx.m ORDER BY day DESC
