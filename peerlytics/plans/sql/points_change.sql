SELECT * FROM ({points_change}) p ORDER BY points_change DESC
