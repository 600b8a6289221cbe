-- uses: log_entries, classified_agents
SELECT coalesce(agent_type, '') AS agent_type,
       coalesce(agent_family, '') AS agent_family,
       count(*) AS requests,
       count(DISTINCT ip) AS ips,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_served,
       count(*) FILTER (is_robot) AS keyword_robots
FROM log_entries LEFT JOIN classified_agents USING (user_agent)
GROUP BY 1, 2
