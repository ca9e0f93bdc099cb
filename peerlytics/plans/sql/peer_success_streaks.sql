WITH d AS (
  SELECT peer, day, start_time, check_id, outcome = 'success' AS good
  FROM ({outcomes}) o WHERE outcome <> 'pending' AND peer IS NOT NULL
), r AS (
  SELECT *, sum(CASE WHEN good THEN 0 ELSE 1 END) OVER (
    PARTITION BY peer ORDER BY day, start_time NULLS FIRST, check_id ROWS UNBOUNDED PRECEDING) AS island
  FROM d
)
SELECT peer, CAST(max(n) AS BIGINT) AS longest_streak
FROM (SELECT peer, island, count(*) FILTER (WHERE good) AS n FROM r GROUP BY peer, island) s
GROUP BY peer
