SELECT peer_nickname AS peer FROM ({gate}) g WHERE state = 1 AND time < {before}
GROUP BY peer_nickname HAVING count(*) >= {times}
