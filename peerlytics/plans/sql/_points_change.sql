SELECT peer, CAST(sum(d) AS BIGINT) AS points_change
FROM (
  SELECT checking_peer_nickname AS peer, num_transferred_points AS d FROM transferred_points
  UNION ALL
  SELECT peer_being_checked_nickname, -num_transferred_points FROM transferred_points
) t
WHERE peer IS NOT NULL
GROUP BY peer
