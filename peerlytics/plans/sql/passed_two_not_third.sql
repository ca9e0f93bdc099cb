WITH r AS (SELECT c.peer_nickname AS peer, c.task_name AS task FROM xp x JOIN checks c ON c.id = x.check_id WHERE c.peer_nickname IS NOT NULL),
t1 AS (SELECT peer FROM r WHERE task = '{task1}'),
t2 AS (SELECT peer FROM r WHERE task = '{task2}'),
t3 AS (SELECT peer FROM r WHERE task = '{task3}')
SELECT peer FROM ((SELECT peer FROM t1 INTERSECT SELECT peer FROM t2) EXCEPT SELECT peer FROM t3) q
