-- uses: active_intervals
WITH placed AS (
    SELECT * FROM active_intervals JOIN cell_sites USING (cgi)
    WHERE imsi <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
), centres AS (
    SELECT imsi, count(DISTINCT cgi) AS cells,
           weighted_avg(latitude, gap_seconds) AS centre_latitude,
           weighted_avg(longitude, gap_seconds) AS centre_longitude
    FROM placed
    GROUP BY imsi
)
SELECT imsi, cells, centre_latitude, centre_longitude,
       sqrt(weighted_avg((2 * 6371 * asin(sqrt(
           sin(radians(latitude - centre_latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(centre_latitude)) * sin(radians(longitude - centre_longitude) / 2) ^ 2
       ))) ^ 2, gap_seconds)) AS radius_km
FROM placed JOIN centres USING (imsi)
GROUP BY imsi, cells, centre_latitude, centre_longitude
