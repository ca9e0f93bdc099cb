SELECT c.id AS check_id, c.peer_nickname AS peer, c.task_name AS task, c.check_date AS day,
  (SELECT min(s.time) FROM p2p s WHERE s.check_id = c.id AND s.p2p_check_status = 'Start') AS start_time,
  CASE
    WHEN EXISTS (SELECT 1 FROM p2p f WHERE f.check_id = c.id AND f.p2p_check_status = 'Failure')
      OR EXISTS (SELECT 1 FROM verter f WHERE f.check_id = c.id AND f.verter_check_status = 'Failure') THEN 'failure'
    WHEN EXISTS (SELECT 1 FROM p2p s WHERE s.check_id = c.id AND s.p2p_check_status = 'Success')
      AND (NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.verter_check_status IN ('Start', 'Success', 'Failure'))
           OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.verter_check_status = 'Success')) THEN 'success'
    ELSE 'pending'
  END AS outcome
FROM checks c
