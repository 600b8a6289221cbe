-- uses: continuous_pairs
WITH travelled AS (
    SELECT imsi, loc, next_loc,
           (SELECT coalesce(min(district), '') FROM cell_sites s WHERE s.loc = m.loc) AS district,
           (SELECT coalesce(min(s.district), '') FROM cell_sites s WHERE s.loc = m.next_loc) AS next_district,
           count(DISTINCT imsi) OVER (PARTITION BY loc, next_loc) >= 5 AS by_place
    FROM continuous_pairs m
    WHERE loc <> next_loc
), named AS (
    SELECT imsi, CASE
        WHEN by_place THEN ['place', loc, next_loc]
        WHEN count(DISTINCT imsi) OVER (PARTITION BY by_place, district, next_district) >= 5
            THEN ['district', district, next_district]
        ELSE ['network', '', '']
    END AS flow
    FROM travelled
)
SELECT flow[1] AS grain, flow[2] AS origin, flow[3] AS destination, count(DISTINCT imsi) AS subscribers,
       count(*) AS moves
FROM named
GROUP BY ALL
