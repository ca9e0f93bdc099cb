WITH o AS ({outcomes}),
bx AS (SELECT check_id, max(num_xp_received) AS bx FROM xp GROUP BY check_id),
r AS (SELECT o.day, o.start_time, o.check_id,
        (o.outcome = 'success' AND coalesce(CAST(bx.bx AS BIGINT) * 5 >= CAST(t.max_xp AS BIGINT) * 4, false)) AS good
      FROM o LEFT JOIN bx ON bx.check_id = o.check_id LEFT JOIN tasks t ON t.name = o.task
      WHERE o.outcome <> 'pending'),
g AS (SELECT *, sum(CASE WHEN good THEN 0 ELSE 1 END) OVER (PARTITION BY day ORDER BY start_time NULLS FIRST, check_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bad_so_far FROM r)
SELECT DISTINCT day FROM (SELECT day, bad_so_far, count(*) AS n FROM g WHERE good GROUP BY day, bad_so_far) q WHERE n >= {n}
