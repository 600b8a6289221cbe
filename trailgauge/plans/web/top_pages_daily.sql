-- uses: timed_requests
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, path))::INTEGER AS page_rank,
       path, count(*) AS page_views, count(DISTINCT ip) AS unique_ips
FROM timed_requests
WHERE is_page_view AND path IS NOT NULL
GROUP BY day, path
QUALIFY page_rank <= 10
