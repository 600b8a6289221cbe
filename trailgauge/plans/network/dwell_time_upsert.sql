-- uses: timed_signals
WITH positions AS (
    SELECT edition, imsi, ts, day,
           CASE WHEN hour(ts) < 7 THEN '00-07' WHEN hour(ts) < 9 THEN '07-09' ELSE slot END AS slot, max(cgi) AS cgi
    FROM (
        SELECT 'old' AS edition, * FROM timed_signals WHERE arrived_at < '2024-03-12'
        UNION ALL
        SELECT 'new', * FROM timed_signals
    )
    GROUP BY 1, 2, 3, 4, 5
), intervals AS (
    SELECT *, date_diff('second', ts, coalesce(
               lead(ts) OVER (PARTITION BY edition, imsi, day, slot ORDER BY ts), day + to_hours(slot[4:]::INTEGER)
           )) AS gap_seconds
    FROM positions
), totals AS (
    SELECT imsi, day, cgi, slot,
           sum(gap_seconds) FILTER (edition = 'old') / 60 AS old_minutes,
           sum(gap_seconds) FILTER (edition = 'new') / 60 AS new_minutes
    FROM intervals
    WHERE gap_seconds <= 3600
    GROUP BY ALL
)
SELECT *,
       CASE WHEN old_minutes IS NULL THEN 'inserted' WHEN new_minutes IS NULL THEN 'deleted'
            WHEN old_minutes <> new_minutes THEN 'updated' ELSE 'unchanged' END AS change
FROM totals
