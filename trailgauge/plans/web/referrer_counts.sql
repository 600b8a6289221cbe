-- uses: log_entries
SELECT referrer_host, count(*) AS hits FROM log_entries WHERE NOT is_excluded GROUP BY ALL
