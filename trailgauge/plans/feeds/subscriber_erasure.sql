-- uses: valid_signals, dwell_time_backfill, normalize_visits, continuous_pairs
WITH erased(imsi) AS (
    VALUES ('001010000000000'), ('001010000007919')
), stored AS (
    SELECT 'signals' AS store, day, imsi FROM valid_signals
    UNION ALL SELECT 'dwell', day, imsi FROM dwell_time_backfill
    UNION ALL SELECT 'visits', ts::DATE, imsi FROM normalize_visits
), edges AS (
    SELECT loc, count(*) AS old_cnt, count(*) FILTER (imsi NOT IN (FROM erased)) AS new_cnt
    FROM continuous_pairs
    GROUP BY loc, next_loc
)
SELECT store, day::VARCHAR AS unit, count(*) AS rows_before, count(*) FILTER (imsi NOT IN (FROM erased)) AS rows_after,
       0::BIGINT AS rows_updated
FROM stored
GROUP BY store, day
UNION ALL
SELECT 'model', loc, count(*), count(*) FILTER (new_cnt > 0),
       if(sum(new_cnt) < sum(old_cnt), count(*) FILTER (new_cnt > 0), 0)
FROM edges
GROUP BY loc
