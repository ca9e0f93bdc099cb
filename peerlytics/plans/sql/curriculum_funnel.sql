WITH o AS ({outcomes}), ready AS (
  SELECT DISTINCT t.name AS task, o.peer, (SELECT min(day) FROM o p WHERE p.peer = o.peer AND p.task = t.entry_condition AND p.outcome = 'success') AS since
  FROM tasks t JOIN o ON o.task = t.entry_condition AND o.outcome = 'success' AND o.peer IS NOT NULL
), tried AS (
  SELECT r.task, r.peer, r.since, min(CASE WHEN o.outcome = 'success' THEN o.day END) AS passed
  FROM ready r JOIN o ON o.peer = r.peer AND o.task = r.task AND o.day >= r.since GROUP BY r.task, r.peer, r.since
)
SELECT DISTINCT name AS task, (SELECT count(*) FROM ready r WHERE r.task = name) AS ready_peers,
  (SELECT count(*) FROM tried r WHERE r.task = name) AS tried_peers,
  (SELECT count(passed) FROM tried r WHERE r.task = name) AS passed_peers,
  (SELECT median(passed - since) FROM tried r WHERE r.task = name) AS median_days
FROM tasks WHERE entry_condition IS NOT NULL
