SELECT peer, CAST(sum(d) AS BIGINT) AS points_change
FROM (SELECT peer1 AS peer, points_amount AS d FROM ({net_points}) n1
      UNION ALL SELECT peer2, -points_amount FROM ({net_points}) n2) t
GROUP BY peer ORDER BY points_change DESC
