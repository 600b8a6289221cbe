-- uses: timed_signals
SELECT coalesce(s.cgi, c.cgi) AS cgi,
       CASE WHEN c.cgi IS NULL THEN 'unregistered' WHEN s.cgi IS NULL THEN 'unused' ELSE 'incomplete' END AS problem,
       count(imsi) AS signals,
       count(DISTINCT imsi) AS subscribers
FROM timed_signals s FULL JOIN cell_sites c ON s.cgi = c.cgi
WHERE s.cgi IS NULL OR loc IS NULL OR district IS NULL OR latitude IS NULL OR longitude IS NULL
GROUP BY 1, 2
