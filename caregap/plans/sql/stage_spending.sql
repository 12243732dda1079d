SELECT * FROM stage_spending
