SELECT DISTINCT * FROM time_tracking WHERE peer_nickname IS NOT NULL AND state IN (1, 2)
