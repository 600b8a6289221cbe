-- uses: log_entries
SELECT referrer_host, count(*) AS hits, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM log_entries
WHERE NOT is_excluded
GROUP BY referrer_host
