WITH named AS (
  SELECT first_peer_nickname AS a, second_peer_nickname AS b, count(*) AS n FROM friends GROUP BY ALL
), linked AS (
  SELECT a AS peer, b AS friend, n FROM named
  UNION ALL
  SELECT b, a, n FROM named WHERE a <> b
), votes AS (
  SELECT peer_nickname AS friend, recommended_peer_nickname AS recommended_peer, count(*) AS m FROM recommendations GROUP BY ALL
), scored AS (
  SELECT peer, recommended_peer, sum(n * m) AS score
  FROM linked JOIN votes USING (friend)
  WHERE recommended_peer <> peer AND peer IN (SELECT nickname FROM peers)
  GROUP BY ALL
)
SELECT peer, recommended_peer FROM scored QUALIFY rank() OVER (PARTITION BY peer ORDER BY score DESC) = 1
