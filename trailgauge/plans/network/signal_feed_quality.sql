-- uses: signal_fields
SELECT file_name,
       count(*) AS total_lines,
       count(*) - count(time_text) AS short_lines,
       count(time_text) - count(ts) AS bad_times,
       count(ts) AS valid_lines,
       count(*) FILTER (arrived_at > ts + INTERVAL 48 HOUR) AS late_lines,
       count(*) - count(DISTINCT coalesce(line, '')) AS repeated_lines,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM signal_fields
GROUP BY file_name
