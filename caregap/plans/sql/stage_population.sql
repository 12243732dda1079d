SELECT * FROM stage_population
