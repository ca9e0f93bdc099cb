SELECT DISTINCT peer_nickname AS peer FROM time_tracking WHERE date = DATE '{day}' AND state = 1 AND peer_nickname IS NOT NULL
EXCEPT
SELECT peer_nickname FROM time_tracking WHERE date = DATE '{day}' AND state = 2
