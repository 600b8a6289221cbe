-- uses: timed_signals
SELECT imsi, day, cgi, slot, sum(gap_seconds) / 60 AS stay_minutes
FROM (
    SELECT imsi, day, slot, max(cgi) AS cgi,
           date_diff('second', ts, coalesce(
               lead(ts) OVER (PARTITION BY imsi, day, slot ORDER BY ts), day + to_hours(slot[4:]::INTEGER)
           )) AS gap_seconds
    FROM timed_signals
    WHERE on_time
    GROUP BY imsi, ts, day, slot
)
WHERE gap_seconds <= 3600
GROUP BY ALL
