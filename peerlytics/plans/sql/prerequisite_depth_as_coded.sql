WITH above AS (
  WITH RECURSIVE a(task, ancestor, distance) AS (
    SELECT name, entry_condition, 1 FROM tasks WHERE entry_condition IS NOT NULL
    UNION ALL
    SELECT a.task, t.entry_condition, a.distance + 1 FROM a JOIN tasks t ON t.name = a.ancestor
    WHERE t.entry_condition IS NOT NULL AND a.distance < (SELECT count(*) FROM tasks)
  )
  SELECT task, ancestor, CAST(min(distance) AS BIGINT) AS distance FROM a GROUP BY task, ancestor
)
SELECT task, distance AS prev_count FROM above WHERE ancestor = '{root}' AND task <> '{root}' AND '{root}' IN (SELECT name FROM tasks)
UNION ALL
SELECT name, 0 FROM tasks WHERE name = '{root}'
