-- uses: timed_visits
SELECT prev_loc, loc, next_loc, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY prev_loc, loc) AS probability
FROM (
    SELECT lag(loc) OVER history AS prev_loc, loc, lead(loc) OVER history AS next_loc,
           ts - lag(ts) OVER history AS pause_before, lead(ts) OVER history - ts AS pause_after
    FROM timed_visits
    WINDOW history AS (PARTITION BY imsi ORDER BY ts, loc)
)
WHERE pause_before < INTERVAL 12 HOUR AND pause_after < INTERVAL 12 HOUR
GROUP BY prev_loc, loc, next_loc
QUALIFY row_number() OVER (PARTITION BY prev_loc, loc ORDER BY count(*) DESC, next_loc) <= 3
