SELECT c.peer_nickname AS peer, c.task_name AS task, x.num_xp_received AS xp FROM xp x JOIN checks c ON c.id = x.check_id
