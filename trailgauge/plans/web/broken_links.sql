-- uses: timed_requests
WITH failures AS (
    SELECT * FROM timed_requests WHERE status = 404 AND path IS NOT NULL
)
SELECT *,
       (SELECT referrer_host FROM failures f WHERE f.path = b.path AND referrer_host <> ''
        GROUP BY referrer_host ORDER BY count(*) DESC, referrer_host LIMIT 1) AS top_referrer_host,
       EXISTS (FROM timed_requests r WHERE r.path = b.path AND status = 200 AND ts > last_error_ts) AS recovered
FROM (
    SELECT path, count(*) AS errors, min(ts) AS first_error_ts, max(ts) AS last_error_ts FROM failures GROUP BY path
) b
