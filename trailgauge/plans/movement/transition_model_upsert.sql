-- uses: timed_visits, transition_probabilities
WITH earlier AS (
    SELECT loc, next_loc, count(*) AS old_cnt
    FROM (
        SELECT loc, lead(loc) OVER history AS next_loc, lead(ts) OVER history - ts AS pause
        FROM timed_visits
        WHERE arrived_at < '2024-03-04'
        WINDOW history AS (PARTITION BY imsi ORDER BY ts, loc)
    )
    WHERE pause < INTERVAL 12 HOUR
    GROUP BY loc, next_loc
)
SELECT loc, next_loc, coalesce(old_cnt, 0) AS old_cnt, coalesce(cnt, 0) AS new_cnt, probability
FROM earlier FULL JOIN transition_probabilities USING (loc, next_loc)
