SELECT c.peer_nickname AS peer, CAST(sum(x.num_xp_received) AS BIGINT) AS xp
FROM xp x JOIN checks c ON c.id = x.check_id WHERE c.peer_nickname IS NOT NULL
GROUP BY c.peer_nickname ORDER BY xp DESC, peer LIMIT 1
