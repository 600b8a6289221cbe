-- uses: session_page_views
SELECT source AS referrer_host, count(*) AS sessions, count(*) FILTER (depth = 1) AS bounces,
       avg(depth) AS mean_page_views, avg(duration) AS mean_seconds
FROM (
    SELECT first(referrer_host ORDER BY ts, referrer_host) AS source, count(*) AS depth,
           epoch(max(ts) - min(ts)) AS duration
    FROM session_page_views
    GROUP BY ip, user_agent, session_number
)
GROUP BY source
