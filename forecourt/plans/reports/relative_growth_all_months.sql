WITH pairs AS ${year_over_year_pairs}
SELECT * FROM ${growth_of_pairs}
