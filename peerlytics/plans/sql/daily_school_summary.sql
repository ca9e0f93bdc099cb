WITH o AS ({outcomes}),
days AS (SELECT check_date AS d FROM checks UNION SELECT date FROM time_tracking WHERE state = 1),
c AS (SELECT day AS d, count(*) AS checks, count(*) FILTER (WHERE outcome = 'success') AS successes,
        count(*) FILTER (WHERE outcome = 'failure') AS failures, count(*) FILTER (WHERE outcome = 'pending') AS pending
      FROM o GROUP BY day),
x AS (SELECT c.check_date AS d, sum(x.num_xp_received) AS xp FROM xp x JOIN checks c ON c.id = x.check_id GROUP BY 1),
v AS (SELECT date AS d, count(DISTINCT peer_nickname) AS visitors FROM time_tracking WHERE state = 1 GROUP BY date)
SELECT days.d AS day, CAST(coalesce(c.checks, 0) AS BIGINT) AS checks, CAST(coalesce(c.successes, 0) AS BIGINT) AS successes,
  CAST(coalesce(c.failures, 0) AS BIGINT) AS failures, CAST(coalesce(c.pending, 0) AS BIGINT) AS pending,
  CAST(coalesce(x.xp, 0) AS BIGINT) AS xp_awarded, CAST(coalesce(v.visitors, 0) AS BIGINT) AS visitors
FROM days LEFT JOIN c ON c.d = days.d LEFT JOIN x ON x.d = days.d LEFT JOIN v ON v.d = days.d
