WITH e AS (SELECT * FROM ({gate}) g WHERE state = 1),
m AS (SELECT month(p.birthday) AS mo, count(*) AS total, count(*) FILTER (WHERE e.time < 43200) AS early
      FROM e JOIN peers p ON p.nickname = e.peer_nickname WHERE p.birthday IS NOT NULL GROUP BY 1)
SELECT monthname(make_date(2000, CAST(g.mo AS INTEGER), 1)) AS month,
  CAST(CASE WHEN m.total > 0 THEN round_even(CAST(m.early AS DOUBLE) / CAST(m.total AS DOUBLE) * 100.0, 0) ELSE 0 END AS INTEGER) AS early_entries
FROM (SELECT range AS mo FROM range(1, 13)) g LEFT JOIN m ON m.mo = g.mo ORDER BY g.mo
