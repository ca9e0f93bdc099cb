WITH n AS (SELECT count(*) AS n FROM tasks WHERE regexp_matches(name, '^{block}[0-9]_')),
t AS (SELECT name FROM tasks, n WHERE regexp_matches(name, '^{block}' || CAST(n.n AS VARCHAR) || '_'))
SELECT c.peer_nickname AS peer, c.check_date AS day
FROM checks c JOIN t ON c.task_name = t.name
JOIN p2p p ON p.check_id = c.id AND p.p2p_check_status = 'Success'
JOIN verter v ON v.check_id = c.id AND v.verter_check_status = 'Success'
