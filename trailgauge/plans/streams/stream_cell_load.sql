-- uses: timed_signals
SELECT cgi, date_trunc('hour', ts) AS hour_start, count(*) FILTER (feed = 'POS') AS updates,
       count(*) FILTER (feed = 'NET') AS accesses
FROM timed_signals
WHERE on_time
GROUP BY ALL
