-- uses: timed_requests
WITH calendar AS (
    SELECT day, day + to_minutes(5 * unnest(range(288))) AS start FROM (SELECT DISTINCT day FROM timed_requests)
), metered AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS start, sum(bytes) * 8 / 300 AS bps FROM timed_requests GROUP BY 1
)
SELECT day, avg(bps) AS mean_bps, quantile_disc(bps, 0.95) AS billed_bps, max(bps) AS peak_bps,
       first(start ORDER BY bps DESC, start) FILTER (bps > 0) AS peak_start
FROM (SELECT day, start, coalesce(bps, 0) AS bps FROM calendar LEFT JOIN metered USING (start))
GROUP BY day
