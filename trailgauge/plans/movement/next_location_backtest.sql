-- uses: continuous_pairs
WITH ranked AS (
    SELECT loc, next_loc, row_number() OVER (PARTITION BY loc ORDER BY count(*) DESC, next_loc) AS choice
    FROM continuous_pairs
    WHERE next_ts < '2024-03-11'
    GROUP BY loc, next_loc
)
SELECT ts::DATE AS day,
       count(*) AS moves,
       count(*) FILTER (loc IN (SELECT loc FROM ranked)) AS covered,
       count(*) FILTER (choice = 1) AS top1_hits,
       count(*) FILTER (choice <= 3) AS top3_hits,
       top3_hits / moves AS hit_rate
FROM continuous_pairs LEFT JOIN ranked USING (loc, next_loc)
WHERE ts >= '2024-03-11'
GROUP BY 1
