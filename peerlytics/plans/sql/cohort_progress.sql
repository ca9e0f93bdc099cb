WITH o AS ({outcomes}), c AS (
  SELECT peer_nickname AS peer, CAST(date_trunc('month', min(check_date)) AS DATE) AS cohort_month FROM checks WHERE peer_nickname IS NOT NULL GROUP BY 1
), months AS (
  SELECT cohort_month, count(*) AS peers,
    CAST(unnest(generate_series(CAST(cohort_month AS TIMESTAMP), (SELECT date_trunc('month', max(check_date)) FROM checks)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM c GROUP BY cohort_month
)
SELECT m.cohort_month, m.month, m.peers,
  (SELECT count(DISTINCT c.peer) FROM c JOIN checks k ON k.peer_nickname = c.peer
   WHERE c.cohort_month = m.cohort_month AND date_trunc('month', k.check_date) = m.month) AS active_peers,
  (SELECT count(DISTINCT (o.peer, o.task)) FROM c JOIN o ON o.peer = c.peer
   WHERE c.cohort_month = m.cohort_month AND o.task IS NOT NULL AND o.outcome = 'success' AND date_trunc('month', o.day) <= m.month) AS passed_tasks
FROM months m
