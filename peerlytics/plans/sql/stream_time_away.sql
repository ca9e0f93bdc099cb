SELECT peer, day, CAST(sum(returned_at - left_at) AS BIGINT) AS seconds_away FROM ({absences}) a
WHERE returned_at IS NOT NULL GROUP BY peer, day
