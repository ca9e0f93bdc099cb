WITH o AS ({outcomes}), tries AS (
  SELECT *, row_number() OVER (PARTITION BY peer, task ORDER BY day, check_id) AS nth FROM o WHERE peer IS NOT NULL AND outcome <> 'pending'
), firsts AS (SELECT peer, task, min(nth) AS nth FROM tries WHERE outcome = 'success' GROUP BY peer, task)
SELECT name AS task, (SELECT count(*) FROM tries r WHERE r.task = name) AS tries,
  (SELECT count(DISTINCT peer) FROM tries r WHERE r.task = name) AS peers_tried,
  (SELECT count(*) FROM firsts f WHERE f.task = name) AS peers_passed,
  (SELECT count(*) FROM firsts f WHERE f.task = name AND nth = 1) AS first_try_passes,
  (SELECT avg(nth) FROM firsts f WHERE f.task = name) AS mean_tries_to_pass
FROM tasks
