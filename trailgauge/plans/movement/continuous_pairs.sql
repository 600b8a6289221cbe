-- uses: visit_pairs
SELECT * EXCLUDE (continuous) FROM visit_pairs WHERE continuous
