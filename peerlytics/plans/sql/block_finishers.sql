WITH o AS ({outcomes}),
bt AS (SELECT name FROM tasks WHERE regexp_extract(name, '^([A-Za-z]+)[0-9]', 1) = '{block}'),
firsts AS (SELECT peer, task, min(day) AS d FROM o
           WHERE outcome = 'success' AND peer IS NOT NULL AND task IN (SELECT name FROM bt) GROUP BY peer, task)
SELECT peer, max(d) AS day FROM firsts GROUP BY peer HAVING count(*) = (SELECT count(*) FROM bt) ORDER BY day DESC
