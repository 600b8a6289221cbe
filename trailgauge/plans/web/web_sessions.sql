-- uses: session_page_views
SELECT ip, user_agent, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_views, count(DISTINCT path) AS paths,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_served
FROM session_page_views
GROUP BY ip, user_agent, session_number
