WITH p AS (SELECT DISTINCT * FROM p2p), v AS (SELECT DISTINCT * FROM verter),
k AS (
  SELECT c.id,
    (SELECT count(*) FROM p WHERE p.check_id = c.id) AS p_rows,
    (SELECT count(*) FROM p WHERE p.check_id = c.id AND p.p2p_check_status = 'Start') AS p_starts,
    (SELECT count(*) FROM p WHERE p.check_id = c.id AND p.p2p_check_status IN ('Success', 'Failure')) AS p_verdicts,
    (SELECT count(*) FROM v WHERE v.check_id = c.id AND v.verter_check_status = 'Start') AS v_starts,
    (SELECT count(*) FROM v WHERE v.check_id = c.id AND v.verter_check_status IN ('Success', 'Failure')) AS v_verdicts,
    c.task_name, c.peer_nickname
  FROM checks c
), open_reviews AS (
  SELECT DISTINCT k.id, k.task_name, k.peer_nickname, p.checking_peer_nickname AS reviewer
  FROM k JOIN p ON p.check_id = k.id AND p.p2p_check_status = 'Start'
  WHERE k.p_verdicts = 0 AND k.task_name IS NOT NULL AND k.peer_nickname IS NOT NULL AND p.checking_peer_nickname IS NOT NULL
)
SELECT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'no_p2p_stage' AS rule FROM k WHERE p_rows = 0
UNION SELECT 'checks', CAST(id AS VARCHAR), 'several_p2p_starts' FROM k WHERE p_starts >= 2
UNION SELECT 'checks', CAST(id AS VARCHAR), 'several_p2p_verdicts' FROM k WHERE p_verdicts >= 2
UNION SELECT 'checks', CAST(id AS VARCHAR), 'several_verter_starts' FROM k WHERE v_starts >= 2
UNION SELECT 'checks', CAST(id AS VARCHAR), 'several_verter_verdicts' FROM k WHERE v_verdicts >= 2
UNION SELECT 'checks', CAST(a.id AS VARCHAR), 'open_review_twice' FROM open_reviews a WHERE EXISTS (
  SELECT 1 FROM open_reviews b WHERE b.task_name = a.task_name AND b.peer_nickname = a.peer_nickname
    AND b.reviewer = a.reviewer AND b.id <> a.id)
