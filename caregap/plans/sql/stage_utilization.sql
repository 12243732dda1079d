SELECT * EXCLUDE (landed_at) FROM stage_utilization
