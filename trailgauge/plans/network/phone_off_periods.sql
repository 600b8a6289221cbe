-- uses: dedupe_signals
SELECT *, date_diff('second', last_ts, next_ts) AS gap_seconds
FROM (
    SELECT imsi, ts AS last_ts, lead(ts) OVER history AS next_ts, cgi AS last_cgi, lead(cgi) OVER history AS next_cgi
    FROM dedupe_signals
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
)
WHERE gap_seconds > 3600
