SELECT p.checking_peer_nickname AS checking_peer, c.peer_nickname AS checked_peer, count(*) AS num_transferred_points
FROM (SELECT DISTINCT * FROM p2p) p JOIN checks c ON c.id = p.check_id
WHERE p.p2p_check_status = 'Start' AND p.checking_peer_nickname IS NOT NULL AND c.peer_nickname IS NOT NULL
GROUP BY 1, 2
