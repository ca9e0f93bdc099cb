WITH RECURSIVE d(task, prev_count) AS (
  SELECT name, 0 FROM tasks WHERE entry_condition IS NULL
  UNION ALL
  SELECT t.name, d.prev_count + 1 FROM tasks t JOIN d ON t.entry_condition = d.task
)
SELECT task, CAST(prev_count AS BIGINT) AS prev_count FROM d
