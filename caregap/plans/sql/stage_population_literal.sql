SELECT * FROM stage_population_literal
