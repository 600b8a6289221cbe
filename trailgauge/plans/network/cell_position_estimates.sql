-- uses: cell_links
WITH estimates AS (
    SELECT l.cgi, count(*) AS partners,
           weighted_avg(latitude, (handovers + 20 * bounces) ^ 2) AS latitude,
           weighted_avg(longitude, (handovers + 20 * bounces) ^ 2) AS longitude
    FROM cell_links l JOIN cell_sites s ON s.cgi = l.partner
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
    GROUP BY l.cgi
)
SELECT e.*,
       2 * 6371 * asin(sqrt(
           sin(radians(e.latitude - s.latitude) / 2) ^ 2
           + cos(radians(e.latitude)) * cos(radians(s.latitude)) * sin(radians(e.longitude - s.longitude) / 2) ^ 2
       )) AS offset_km
FROM estimates e LEFT JOIN cell_sites s ON s.cgi = e.cgi
