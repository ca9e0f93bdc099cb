SELECT peer_nickname AS peer FROM time_tracking WHERE peer_nickname IS NOT NULL AND state = 1 AND time <= {before}
GROUP BY peer_nickname HAVING count(*) >= {times}
