-- uses: dwell_intervals
SELECT * EXCLUDE (active) FROM dwell_intervals WHERE active
