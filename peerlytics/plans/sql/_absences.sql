SELECT peer_nickname AS peer, date AS day, time AS left_at, CASE WHEN next_state = 1 THEN next_time END AS returned_at
FROM (
  SELECT *,
    lead(state) OVER (PARTITION BY peer_nickname, date ORDER BY time, id) AS next_state,
    lead(time) OVER (PARTITION BY peer_nickname, date ORDER BY time, id) AS next_time,
    sum(CASE WHEN state = 2 THEN 1 ELSE 0 END) OVER (
      PARTITION BY peer_nickname, date ORDER BY time, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_exits
  FROM ({gate}) g
) o
WHERE state = 2 AND later_exits > 0
