WITH o AS ({outcomes}),
b AS (SELECT o.peer, o.outcome FROM o JOIN peers p ON p.nickname = o.peer
      WHERE month(o.day) = month(p.birthday) AND day(o.day) = day(p.birthday)),
counts AS (SELECT CAST(count(DISTINCT peer) FILTER (WHERE outcome = 'success') AS BIGINT) AS s,
                  CAST(count(DISTINCT peer) FILTER (WHERE outcome = 'failure') AS BIGINT) AS f FROM b)

SELECT
  CASE WHEN s + f > 0 THEN CAST(CAST((2000 * s + s + f) // (2 * (s + f)) AS DECIMAL(37, 3)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(38, 3)) END AS successful_checks,
  CASE WHEN s + f > 0 THEN CAST(CAST((2000 * f + s + f) // (2 * (s + f)) AS DECIMAL(37, 3)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(38, 3)) END AS unsuccessful_checks
FROM counts
