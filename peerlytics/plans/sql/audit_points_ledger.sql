WITH s AS (
  SELECT checking_peer_nickname AS a, peer_being_checked_nickname AS b, sum(num_transferred_points) AS n
  FROM transferred_points WHERE checking_peer_nickname IS NOT NULL AND peer_being_checked_nickname IS NOT NULL
  GROUP BY 1, 2
), k AS (
  SELECT p.checking_peer_nickname AS a, c.peer_nickname AS b, count(*) AS n
  FROM (SELECT DISTINCT * FROM p2p) p JOIN checks c ON c.id = p.check_id
  WHERE p.p2p_check_status = 'Start' AND p.checking_peer_nickname IS NOT NULL AND c.peer_nickname IS NOT NULL
  GROUP BY 1, 2
)
SELECT coalesce(s.a, k.a) AS checking_peer, coalesce(s.b, k.b) AS checked_peer,
  CAST(coalesce(s.n, 0) AS BIGINT) AS stored_points, CAST(coalesce(k.n, 0) AS BIGINT) AS counted_starts
FROM s FULL OUTER JOIN k ON s.a = k.a AND s.b = k.b
WHERE coalesce(s.n, 0) <> coalesce(k.n, 0)
