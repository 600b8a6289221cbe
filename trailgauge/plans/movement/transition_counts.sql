-- uses: continuous_pairs
SELECT loc, next_loc, count(*) AS cnt FROM continuous_pairs GROUP BY loc, next_loc
