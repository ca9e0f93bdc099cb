{net_points}
