-- uses: latest_places, transition_probabilities
WITH RECURSIVE model AS MATERIALIZED (
    FROM transition_probabilities
), crowd(step, loc, expected) AS (
    SELECT 0, loc, count(*)::DOUBLE FROM latest_places GROUP BY loc
    UNION ALL
    SELECT step + 1, coalesce(next_loc, loc), sum(expected * coalesce(probability, 1))
    FROM crowd LEFT JOIN model USING (loc)
    WHERE step < 6
    GROUP BY 1, 2
)
SELECT * FROM crowd
