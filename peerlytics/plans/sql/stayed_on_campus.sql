SELECT DISTINCT peer_nickname AS peer FROM ({gate}) g WHERE date = DATE '{day}' AND state = 1
EXCEPT
SELECT peer FROM ({absences}) a WHERE day = DATE '{day}'
