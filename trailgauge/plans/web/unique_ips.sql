-- uses: log_entries
SELECT count(DISTINCT ip) AS unique_ips FROM log_entries WHERE NOT is_robot
