-- uses: timed_visits
WITH footprints AS (
    SELECT imsi, loc, count(*) OVER (PARTITION BY imsi) AS size FROM timed_visits GROUP BY imsi, loc QUALIFY size >= 5
)
SELECT a.imsi AS imsi_a, b.imsi AS imsi_b, count(*) AS shared_places,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints a JOIN footprints b USING (loc)
WHERE a.imsi < b.imsi
GROUP BY a.imsi, b.imsi, a.size, b.size
HAVING similarity >= 0.5
