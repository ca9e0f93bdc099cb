WITH passed AS (
  SELECT DISTINCT checking_peer_nickname AS reviewer, check_id FROM p2p
  WHERE p2p_check_status = 'Success' AND check_id IS NOT NULL AND checking_peer_nickname IS NOT NULL
), counted AS (
  SELECT reviewer, count(*) AS passed_checks,
    count(*) FILTER (WHERE check_id IN (SELECT check_id FROM verter WHERE verter_check_status IN ('Success', 'Failure') AND check_id IS NOT NULL)) AS autotested,
    count(*) FILTER (WHERE check_id IN (SELECT check_id FROM verter WHERE verter_check_status = 'Failure' AND check_id IS NOT NULL)) AS overturned
  FROM passed GROUP BY reviewer
)
SELECT *, CASE WHEN autotested > 0 THEN overturned / autotested END AS overturned_share FROM counted
