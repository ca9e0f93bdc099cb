WITH o AS ({outcomes}), won AS (SELECT DISTINCT peer, task FROM o WHERE outcome = 'success')
SELECT p.nickname AS peer, t.name AS task, (SELECT count(*) FROM checks c WHERE c.peer_nickname = p.nickname AND c.task_name = t.name) AS attempts
FROM peers p, tasks t
WHERE (p.nickname, t.name) NOT IN (SELECT (peer, task) FROM won WHERE peer IS NOT NULL AND task IS NOT NULL)
  AND (t.entry_condition IS NULL OR t.entry_condition IN (SELECT name FROM tasks)
       AND EXISTS (SELECT 1 FROM won w WHERE w.peer = p.nickname AND w.task = t.entry_condition))
