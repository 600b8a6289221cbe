-- uses: continuous_pairs
SELECT loc, count(*) AS total FROM continuous_pairs GROUP BY loc
