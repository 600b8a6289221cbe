-- uses: dwell_to_visits
SELECT loc, next_loc, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY loc) AS probability
FROM (
    SELECT loc, lead(loc) OVER history AS next_loc, lead(ts) OVER history - ts AS pause
    FROM (SELECT *, strptime(time_text[:13], '%Y-%m-%d %H') AS ts FROM dwell_to_visits)
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
)
WHERE pause < INTERVAL 12 HOUR
GROUP BY loc, next_loc
QUALIFY row_number() OVER (PARTITION BY loc ORDER BY count(*) DESC, next_loc) <= 3
