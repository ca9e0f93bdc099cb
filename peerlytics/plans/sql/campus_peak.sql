WITH g AS ({gate}), spans AS (
  SELECT date, peer_nickname, state, time AS since,
    lead(time, 1, 86400) OVER (PARTITION BY date, peer_nickname ORDER BY time, id) AS until
  FROM g
), moments AS (SELECT DISTINCT date, time FROM g), present AS (
  SELECT m.date, m.time, count(s.date) AS n FROM moments m
  LEFT JOIN spans s ON s.date = m.date AND s.state = 1 AND s.since <= m.time AND m.time < s.until GROUP BY m.date, m.time
)
SELECT date AS day, max(n) AS peak_peers, CASE WHEN max(n) > 0 THEN arg_max(time, (n, -time)) END AS peak_time FROM present GROUP BY date
