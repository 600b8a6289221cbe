-- uses: timed_visits
WITH favourites AS (
    SELECT imsi, list(loc ORDER BY visits DESC, loc) AS places
    FROM (SELECT imsi, loc, count(*) AS visits FROM timed_visits GROUP BY ALL)
    GROUP BY imsi
), crowds AS (
    SELECT known_places, count(*) OVER (PARTITION BY known_places, list_sort(places[:known_places])) AS crowd
    FROM (SELECT places, unnest([1, 2, 3, 4]) AS known_places FROM favourites)
)
SELECT known_places, count(*) AS subscribers, count(*) FILTER (crowd = 1) AS singled_out,
       count(*) FILTER (crowd < 5) AS exposed, exposed / subscribers AS exposed_share
FROM crowds
GROUP BY known_places
