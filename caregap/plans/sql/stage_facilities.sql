SELECT * FROM stage_facilities
