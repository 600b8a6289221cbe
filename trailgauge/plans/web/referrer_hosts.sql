-- uses: log_entries
SELECT referrer, referrer_host, count(*) AS requests FROM log_entries GROUP BY ALL
