SELECT * FROM stage_ruca
