SELECT 'time_tracking' AS table_name, peer_nickname || '|' || strftime(date, '%Y-%m-%d') AS row_key, 'unbalanced_day' AS rule
FROM ({gate}) g GROUP BY peer_nickname, date
HAVING count(*) FILTER (WHERE state = 1) <> count(*) FILTER (WHERE state = 2)
