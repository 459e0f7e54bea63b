SELECT * EXCLUDE (previous_wages) FROM $industry_growth
