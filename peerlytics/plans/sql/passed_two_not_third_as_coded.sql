WITH r AS (SELECT c.peer_nickname AS peer, c.task_name AS task FROM xp x JOIN checks c ON c.id = x.check_id)
SELECT DISTINCT peer FROM r
WHERE EXISTS (SELECT 1 FROM r WHERE task = '{task1}') AND EXISTS (SELECT 1 FROM r WHERE task = '{task2}')
  AND NOT EXISTS (SELECT 1 FROM r WHERE task = '{task3}') AND NOT EXISTS (SELECT 1 FROM r WHERE task IS NULL)
