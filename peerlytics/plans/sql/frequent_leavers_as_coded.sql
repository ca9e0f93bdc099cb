SELECT peer_nickname AS peer FROM time_tracking
WHERE peer_nickname IS NOT NULL AND date BETWEEN DATE '{as_of}' - INTERVAL {days_back} DAY AND DATE '{as_of}'
GROUP BY peer_nickname HAVING count(*) FILTER (WHERE state = 2) > {more_than}
