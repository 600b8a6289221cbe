-- uses: active_intervals
SELECT day, slot, grain, unit, count(DISTINCT imsi) AS subscribers, sum(gap_seconds) / 60 AS stay_minutes
FROM (
    SELECT *,
           unnest(['cell', 'place', 'district', 'network']) AS grain,
           unnest([cgi, coalesce(loc, ''), coalesce(district, ''), '']) AS unit
    FROM active_intervals LEFT JOIN cell_sites USING (cgi)
)
GROUP BY ALL
