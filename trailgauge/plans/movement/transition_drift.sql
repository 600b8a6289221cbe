-- uses: continuous_pairs
WITH counts AS (
    SELECT loc, next_loc, count(*) FILTER (ts < '2024-02-26') AS early, count(*) FILTER (ts >= '2024-02-26') AS late
    FROM continuous_pairs
    GROUP BY loc, next_loc
)
SELECT loc, early_moves, late_moves, sum(abs(early / early_moves - late / late_moves)) / 2 AS drift,
       first(next_loc ORDER BY early DESC, next_loc) AS early_top,
       first(next_loc ORDER BY late DESC, next_loc) AS late_top
FROM counts
JOIN (SELECT loc, sum(early)::BIGINT AS early_moves, sum(late)::BIGINT AS late_moves FROM counts GROUP BY loc)
    USING (loc)
WHERE early_moves > 0 AND late_moves > 0
GROUP BY loc, early_moves, late_moves
