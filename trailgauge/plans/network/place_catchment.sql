-- uses: active_intervals, home_work_cells
SELECT here.loc,
       CASE here.loc WHEN home.loc THEN 'resident' WHEN job.loc THEN 'worker' ELSE 'visitor' END AS role,
       coalesce(home.district, '') AS home_district,
       count(DISTINCT imsi) AS subscribers,
       sum(gap_seconds) / 60 AS stay_minutes,
       sum(gap_seconds) / sum(sum(gap_seconds)) OVER (PARTITION BY here.loc) AS share
FROM active_intervals
JOIN cell_sites here USING (cgi)
LEFT JOIN home_work_cells USING (imsi)
LEFT JOIN cell_sites home ON home.cgi = home_cgi
LEFT JOIN cell_sites job ON job.cgi = work_cgi
WHERE imsi <> '' AND here.loc IS NOT NULL
GROUP BY 1, 2, 3
