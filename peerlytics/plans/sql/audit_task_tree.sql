WITH RECURSIVE reach(name) AS (
  SELECT name FROM tasks WHERE entry_condition IS NULL
  UNION
  SELECT t.name FROM tasks t JOIN reach r ON t.entry_condition = r.name
), roots AS (SELECT name FROM tasks WHERE entry_condition IS NULL)
SELECT 'tasks' AS table_name, name AS row_key, 'several_roots' AS rule FROM roots WHERE (SELECT count(*) FROM roots) >= 2
UNION SELECT 'tasks', '', 'no_root' WHERE (SELECT count(*) FROM roots) = 0
UNION SELECT 'tasks', name, 'missing_parent' FROM tasks t
      WHERE entry_condition IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tasks p WHERE p.name = t.entry_condition)
UNION SELECT 'tasks', name, 'unrooted' FROM tasks WHERE name NOT IN (SELECT name FROM reach)
