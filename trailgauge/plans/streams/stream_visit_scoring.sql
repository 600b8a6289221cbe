-- uses: timed_visits
WITH guesses AS (
    SELECT loc, next_loc AS predicted_loc, count(*) / sum(count(*)) OVER (PARTITION BY loc) AS probability
    FROM (
        SELECT loc, lead(loc) OVER history AS next_loc, lead(ts) OVER history - ts AS pause
        FROM timed_visits
        WHERE arrived_at < '2024-03-11'
        WINDOW history AS (PARTITION BY imsi ORDER BY ts, loc)
    )
    WHERE pause < INTERVAL 12 HOUR
    GROUP BY loc, next_loc
    QUALIFY row_number() OVER (PARTITION BY loc ORDER BY count(*) DESC, next_loc) = 1
)
SELECT imsi, ts, loc, predicted_loc, probability
FROM timed_visits LEFT JOIN guesses USING (loc)
WHERE arrived_at >= '2024-03-11'
