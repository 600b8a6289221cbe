-- uses: timed_requests
SELECT day,
       count(*) FILTER (is_page_view) AS page_views,
       count(DISTINCT ip) FILTER (NOT is_robot) AS unique_ips,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_served,
       max(CASE WHEN arrived_at < '2024-03-04' THEN 1 WHEN arrived_at < '2024-03-11' THEN 2 ELSE 3 END) AS last_delivery
FROM timed_requests
GROUP BY day
