-- Each page view with the number of its session among those of its visitor.
-- uses: timed_requests
SELECT *,
       count(*) FILTER (pause > INTERVAL 1800 SECOND) OVER (PARTITION BY ip, user_agent ORDER BY ts) AS session_number
FROM (
    SELECT *, ts - lag(ts) OVER (PARTITION BY ip, user_agent ORDER BY ts) AS pause
    FROM timed_requests
    WHERE is_page_view
)
