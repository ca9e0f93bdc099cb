WITH f AS (
  SELECT p.nickname,
    coalesce(bool_or(regexp_extract(c.task_name, '^([A-Za-z]+)[0-9]', 1) = '{block1}'), false) AS b1,
    coalesce(bool_or(regexp_extract(c.task_name, '^([A-Za-z]+)[0-9]', 1) = '{block2}'), false) AS b2
  FROM peers p LEFT JOIN checks c ON c.peer_nickname = p.nickname GROUP BY p.nickname
)
SELECT
  CAST(CASE WHEN count(*) > 0 THEN (100 * count(*) FILTER (WHERE b1 AND NOT b2)) // count(*) END AS BIGINT) AS started_block1,
  CAST(CASE WHEN count(*) > 0 THEN (100 * count(*) FILTER (WHERE b2 AND NOT b1)) // count(*) END AS BIGINT) AS started_block2,
  CAST(CASE WHEN count(*) > 0 THEN (100 * count(*) FILTER (WHERE b1 AND b2)) // count(*) END AS BIGINT) AS started_both,
  CAST(CASE WHEN count(*) > 0 THEN (100 * count(*) FILTER (WHERE NOT b1 AND NOT b2)) // count(*) END AS BIGINT) AS started_neither
FROM f
