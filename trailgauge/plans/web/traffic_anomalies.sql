-- uses: timed_requests
WITH hours AS (
    SELECT day + to_hours(h) AS hour_start, h, count(*) FILTER (hour(ts) = h) AS page_views
    FROM (SELECT day, ts, unnest(range(24)) AS h FROM timed_requests WHERE is_page_view)
    GROUP BY day, h
), with_usual AS (
    SELECT *, median(page_views::DOUBLE) OVER (PARTITION BY h) AS usual FROM hours
), with_spread AS (
    SELECT *, median(abs(page_views - usual)) OVER (PARTITION BY h) AS spread FROM with_usual
)
SELECT hour_start, page_views, usual, spread, abs(page_views - usual) > 4 * greatest(spread, 1) AS anomaly
FROM with_spread
