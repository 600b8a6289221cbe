-- uses: timed_requests
SELECT date_trunc('hour', ts) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (is_page_view) AS page_views,
       count(DISTINCT ip) FILTER (NOT is_robot) AS unique_ips,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_served
FROM timed_requests
WHERE on_time
GROUP BY 1
