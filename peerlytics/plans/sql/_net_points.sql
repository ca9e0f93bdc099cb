WITH s AS (
  SELECT checking_peer_nickname AS a, peer_being_checked_nickname AS b, sum(num_transferred_points) AS n
  FROM transferred_points
  WHERE checking_peer_nickname IS NOT NULL AND peer_being_checked_nickname IS NOT NULL
    AND checking_peer_nickname <> peer_being_checked_nickname
  GROUP BY 1, 2
)
SELECT x.a AS peer1, x.b AS peer2, CAST(CASE WHEN y.a IS NULL THEN x.n ELSE x.n - y.n END AS BIGINT) AS points_amount
FROM s x LEFT JOIN s y ON y.a = x.b AND y.b = x.a
WHERE y.a IS NULL OR x.n < y.n OR (x.n = y.n AND x.a < x.b)
