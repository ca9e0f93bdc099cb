WITH p AS (
  SELECT DISTINCT * FROM p2p WHERE checking_peer_nickname IS NOT NULL AND check_id IS NOT NULL
), closed AS (
  SELECT DISTINCT check_id FROM p WHERE p2p_check_status IN ('Success', 'Failure')
), r AS (
  SELECT p.checking_peer_nickname AS reviewer, CAST(date_trunc('month', c.check_date) AS DATE) AS month,
    count(*) FILTER (WHERE p.p2p_check_status = 'Start') AS started,
    count(*) FILTER (WHERE p.p2p_check_status IN ('Success', 'Failure')) AS finished,
    count(DISTINCT CASE WHEN p.p2p_check_status = 'Start' AND k.check_id IS NULL THEN p.check_id END) AS left_open
  FROM p JOIN checks c ON c.id = p.check_id LEFT JOIN closed k ON k.check_id = p.check_id
  GROUP BY 1, 2
)
SELECT reviewer, month, CAST(started AS BIGINT) AS started, CAST(finished AS BIGINT) AS finished,
  CAST(left_open AS BIGINT) AS left_open,
  CASE WHEN sum(started) OVER (PARTITION BY month) > 0
    THEN started / sum(started) OVER (PARTITION BY month) END AS share
FROM r
