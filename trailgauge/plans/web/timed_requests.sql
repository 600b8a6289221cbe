-- The log entries with a real time, in UTC, and with their method and path.
-- uses: log_entries
SELECT * REPLACE (trim(user_agent, '"') AS user_agent),
       local_ts - to_minutes(CASE WHEN t['sign'] = '+' THEN zone_minutes ELSE -zone_minutes END) AS ts,
       ts::DATE AS day,
       len(pieces) IN (2, 3) AND NOT list_contains(pieces, '') AS has_path,
       CASE WHEN has_path THEN pieces[1] END AS method,
       CASE WHEN has_path THEN split_part(pieces[2], '?', 1) END AS path,
       arrived_at BETWEEN ts AND ts + INTERVAL 48 HOUR AS on_time
FROM (
    SELECT *,
           regexp_extract(
               time_local,
               '^\[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:[0-5]\d:[0-5]\d) ([+-])(\d\d)([0-5]\d)\]$',
               ['clock', 'sign', 'hh', 'mm']
           ) AS t,
           try_strptime(t['clock'], '%d/%b/%Y:%H:%M:%S') AS local_ts,
           try_cast(t['hh'] AS INTEGER) * 60 + try_cast(t['mm'] AS INTEGER) AS zone_minutes,
           string_split(trim(request, '"'), ' ') AS pieces
    FROM log_entries
)
WHERE year(local_ts) > 0 AND zone_minutes <= 18 * 60
