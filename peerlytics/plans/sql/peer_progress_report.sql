WITH o AS ({outcomes}),
c AS (SELECT peer, count(*) AS checks, count(DISTINCT task) FILTER (WHERE outcome = 'success') AS passed_tasks, max(day) AS last_check
      FROM o GROUP BY peer),
x AS (SELECT c.peer_nickname AS peer, sum(x.num_xp_received) AS xp FROM xp x JOIN checks c ON c.id = x.check_id GROUP BY 1),
pc AS ({points_change})
SELECT p.nickname AS peer, CAST(coalesce(c.checks, 0) AS BIGINT) AS checks, CAST(coalesce(c.passed_tasks, 0) AS BIGINT) AS passed_tasks,
  CAST(coalesce(x.xp, 0) AS BIGINT) AS total_xp, CAST(coalesce(pc.points_change, 0) AS BIGINT) AS points_change, c.last_check
FROM peers p LEFT JOIN c ON c.peer = p.nickname LEFT JOIN x ON x.peer = p.nickname LEFT JOIN pc ON pc.peer = p.nickname
