-- uses: log_entries, classified_agents
SELECT count(*) FILTER (is_person AND NOT is_excluded AND coalesce(status, 200) = 200) AS page_views,
       count(DISTINCT ip) FILTER (is_person) AS unique_ips,
       count(*) FILTER (NOT is_person) AS robot_requests
FROM (
    SELECT *, agent_type IS DISTINCT FROM 'robot' AS is_person
    FROM log_entries LEFT JOIN classified_agents USING (user_agent)
)
