-- uses: timed_requests, timed_signals, timed_visits
WITH records AS (
    SELECT 'access' AS feed, ts, arrived_at FROM timed_requests
    UNION ALL
    SELECT feed, ts, arrived_at FROM timed_signals
    UNION ALL
    SELECT 'visits', ts, arrived_at FROM timed_visits
)
SELECT feed, limit_hours,
       count(*) FILTER (arrived_at BETWEEN ts AND ts + to_hours(limit_hours)) AS on_time,
       count(*) FILTER (arrived_at > ts + to_hours(limit_hours)) AS late,
       count(*) FILTER (arrived_at < ts) AS future_dated,
       on_time / count(*) AS share
FROM (SELECT *, unnest([1, 6, 12, 24, 48, 96, 168, 336]) AS limit_hours FROM records)
GROUP BY feed, limit_hours
