WITH r AS (
  SELECT checking_peer_nickname AS a, peer_being_checked_nickname AS b, num_transferred_points AS n
  FROM transferred_points WHERE checking_peer_nickname IS NOT NULL AND peer_being_checked_nickname IS NOT NULL
)
SELECT x.a AS peer1, x.b AS peer2, CAST(x.n AS BIGINT) AS points_amount FROM r x
WHERE NOT EXISTS (SELECT 1 FROM r y WHERE y.a = x.b AND y.b = x.a)
UNION
SELECT x.a, x.b, CAST(x.n - y.n AS BIGINT) FROM r x JOIN r y ON y.a = x.b AND y.b = x.a WHERE x.n - y.n <= 0
