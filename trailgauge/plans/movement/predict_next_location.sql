-- uses: latest_places, transition_probabilities
SELECT imsi, (row_number() OVER (PARTITION BY imsi ORDER BY score DESC, next_loc))::INTEGER AS choice,
       loc, next_loc, score
FROM (
    SELECT imsi, loc, next_loc,
           (coalesce(own, 0) + probability) / (sum(coalesce(own, 0)) OVER (PARTITION BY imsi) + 1) AS score
    FROM latest_places
    JOIN transition_probabilities USING (loc)
    LEFT JOIN (SELECT imsi, loc, next_loc, count(*) AS own FROM continuous_pairs GROUP BY ALL)
        USING (imsi, loc, next_loc)
)
QUALIFY choice <= 3
