-- uses: timed_requests
SELECT CASE WHEN hour_text IS NOT NULL THEN 'hour' WHEN day_text IS NOT NULL THEN 'day' ELSE 'all' END AS grain,
       coalesce(hour_text, day_text, 'all') AS period,
       count(*) AS requests,
       count(*) FILTER (is_page_view) AS page_views,
       count(DISTINCT ip) FILTER (NOT is_robot) AS unique_ips,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_served
FROM (SELECT *, day::VARCHAR AS day_text, strftime(ts, '%Y-%m-%d %H') AS hour_text FROM timed_requests)
GROUP BY ROLLUP (day_text, hour_text)
