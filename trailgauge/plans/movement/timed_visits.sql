-- The usable visit lines, timed at the start of their slots.
SELECT *, arrived_at BETWEEN ts AND ts + INTERVAL 48 HOUR AS on_time
FROM (
    SELECT split_part(line, '|', 1) AS imsi,
           try_strptime(regexp_extract(split_part(line, '|', 2), '^\d{4}-\d\d-\d\d \d\d'), '%Y-%m-%d %H') AS ts,
           split_part(line, '|', 3) AS loc,
           arrived_at
    FROM visit_lines
)
WHERE imsi <> '' AND loc <> '' AND year(ts) > 0
