SELECT c.check_date AS day
FROM checks c
JOIN p2p p ON p.check_id = c.id AND p.p2p_check_status = 'Success'
LEFT JOIN verter v ON v.check_id = c.id AND v.verter_check_status = 'Success'
JOIN tasks t ON t.name = c.task_name
JOIN xp x ON x.check_id = c.id AND CAST(x.num_xp_received AS BIGINT) * 5 >= CAST(t.max_xp AS BIGINT) * 4
WHERE v.check_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM verter w WHERE w.check_id = c.id)
GROUP BY c.check_date HAVING count(*) >= {n}
