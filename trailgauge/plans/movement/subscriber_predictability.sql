-- uses: transition_probabilities
SELECT imsi, count(*) AS moves, avg(log2(1 / own_share)) AS own_bits, avg(log2(1 / probability)) AS model_bits
FROM (
    SELECT *, count(*) OVER (PARTITION BY imsi, loc, next_loc) / count(*) OVER (PARTITION BY imsi, loc) AS own_share
    FROM continuous_pairs
)
JOIN transition_probabilities USING (loc, next_loc)
GROUP BY imsi
