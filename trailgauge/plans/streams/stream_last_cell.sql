-- uses: timed_signals
SELECT imsi, last(s.cgi ORDER BY ts, s.cgi) AS cgi, min(ts) AS first_ts, max(ts) AS last_ts
FROM timed_signals s
WHERE imsi <> '' AND s.cgi <> '' AND ts <= arrived_at
GROUP BY imsi
