-- A walker starts anywhere and is followed until the next jump; after 200 steps less than 1e-14 of it is left.
-- uses: transition_probabilities
WITH RECURSIVE model AS MATERIALIZED (
    FROM transition_probabilities
), walk(step, loc, presence) AS (
    SELECT DISTINCT 0, unnest([loc, next_loc]), 1::DOUBLE FROM model
    UNION ALL
    SELECT step + 1, next_loc, 0.85 * sum(presence * probability)
    FROM walk JOIN model USING (loc)
    WHERE step < 200
    GROUP BY 1, 2
)
SELECT loc, sum(presence) / sum(sum(presence)) OVER () AS score FROM walk GROUP BY loc
