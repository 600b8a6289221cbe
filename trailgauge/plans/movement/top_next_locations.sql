-- uses: transition_probabilities
SELECT loc, next_loc, probability
FROM transition_probabilities
QUALIFY row_number() OVER (PARTITION BY loc ORDER BY probability DESC, next_loc) <= 3
