-- Each change of cell by a phone that is switched on.
-- uses: dedupe_signals
SELECT imsi, next_ts AS ts, cgi, next_cgi, then_cgi = cgi AND then_ts - next_ts <= INTERVAL 120 SECOND AS is_bounce
FROM (
    SELECT imsi, ts AS last_ts, cgi, lead(ts) OVER history AS next_ts, lead(cgi) OVER history AS next_cgi,
           lead(ts, 2) OVER history AS then_ts, lead(cgi, 2) OVER history AS then_cgi
    FROM dedupe_signals
    WHERE imsi <> '' AND cgi <> ''
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
)
WHERE cgi <> next_cgi AND next_ts - last_ts <= INTERVAL 3600 SECOND
