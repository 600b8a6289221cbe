-- uses: active_intervals
SELECT imsi, day::VARCHAR || ' ' || slot AS time_text, loc, sum(gap_seconds) / 60 AS stay_minutes
FROM active_intervals JOIN cell_sites USING (cgi)
WHERE imsi <> '' AND loc <> '' AND NOT regexp_matches(loc, '[|\r\n]')
GROUP BY imsi, day, slot, loc
QUALIFY row_number() OVER (PARTITION BY imsi, day, slot ORDER BY sum(gap_seconds) DESC, loc) = 1
