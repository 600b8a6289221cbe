-- uses: timed_requests
WITH paused AS (
    SELECT ip, user_agent, ts, ts - lag(ts) OVER (PARTITION BY ip, user_agent ORDER BY ts) AS pause
    FROM timed_requests
    WHERE is_page_view AND on_time
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND) OVER (PARTITION BY ip, user_agent ORDER BY ts) AS number
    FROM paused
)
SELECT ip, user_agent, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_views
FROM numbered
GROUP BY ip, user_agent, number
