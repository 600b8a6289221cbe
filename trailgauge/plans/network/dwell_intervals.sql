-- uses: timed_signals
SELECT *, gap_seconds <= 3600 AS active
FROM (
    SELECT imsi, ts, day, slot, max(cgi) AS cgi,
           date_diff('second', ts, coalesce(
               lead(ts) OVER (PARTITION BY imsi, day, slot ORDER BY ts), day + to_hours(slot[4:]::INTEGER)
           )) AS gap_seconds
    FROM timed_signals
    GROUP BY imsi, ts, day, slot
)
