-- uses: continuous_pairs
SELECT loc, weekend, start_hour, next_loc, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY loc, weekend, start_hour) AS probability
FROM (SELECT *, isodow(ts) > 5 AS weekend, hour(ts)::INTEGER AS start_hour FROM continuous_pairs)
GROUP BY loc, weekend, start_hour, next_loc
QUALIFY row_number() OVER (PARTITION BY loc, weekend, start_hour ORDER BY count(*) DESC, next_loc) <= 3
