-- uses: clicks
SELECT path, count(*) AS timed_views, sum(seconds)::BIGINT AS total_seconds, median(seconds) AS median_seconds
FROM clicks
GROUP BY path
