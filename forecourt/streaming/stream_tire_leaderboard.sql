SELECT * FROM ${tire_ranking}
