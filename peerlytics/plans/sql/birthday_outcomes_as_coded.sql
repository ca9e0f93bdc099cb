WITH b AS (SELECT c.peer_nickname AS peer, p2p.p2p_check_status AS st FROM checks c
           JOIN peers p ON p.nickname = c.peer_nickname JOIN p2p ON p2p.check_id = c.id
           WHERE month(c.check_date) = month(p.birthday) AND day(c.check_date) = day(p.birthday)),
counts AS (SELECT CAST(count(DISTINCT peer) FILTER (WHERE st = 'Success') AS BIGINT) AS s,
                  CAST(count(DISTINCT peer) FILTER (WHERE st = 'Failure') AS BIGINT) AS f FROM b)

SELECT
  CASE WHEN s + f > 0 THEN CAST(CAST((2000 * s + s + f) // (2 * (s + f)) AS DECIMAL(37, 3)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(38, 3)) END AS successful_checks,
  CASE WHEN s + f > 0 THEN CAST(CAST((2000 * f + s + f) // (2 * (s + f)) AS DECIMAL(37, 3)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(38, 3)) END AS unsuccessful_checks
FROM counts
