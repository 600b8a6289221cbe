-- uses: active_intervals
SELECT imsi,
       first(cgi ORDER BY at_home DESC, cgi) FILTER (at_home > 0) AS home_cgi, max(at_home) / 60 AS home_minutes,
       first(cgi ORDER BY at_work DESC, cgi) FILTER (at_work > 0) AS work_cgi, max(at_work) / 60 AS work_minutes
FROM (
    SELECT imsi, cgi,
           sum(gap_seconds) FILTER (slot = '00-09') AS at_home,
           sum(gap_seconds) FILTER (slot = '09-17' AND isodow(day) <= 5) AS at_work
    FROM active_intervals
    WHERE imsi <> '' AND cgi <> ''
    GROUP BY imsi, cgi
)
WHERE at_home > 0 OR at_work > 0
GROUP BY imsi
