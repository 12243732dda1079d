SELECT * FROM stage_utilization_literal
