-- uses: home_work_cells
SELECT home_district, work_district, count(*) AS subscribers,
       count(*) / sum(count(*)) OVER (PARTITION BY home_district) AS share, avg(km) AS mean_km
FROM (
    SELECT coalesce(h.district, '') AS home_district, coalesce(w.district, '') AS work_district,
           2 * 6371 * asin(sqrt(
               sin(radians(w.latitude - h.latitude) / 2) ^ 2
               + cos(radians(h.latitude)) * cos(radians(w.latitude)) * sin(radians(w.longitude - h.longitude) / 2) ^ 2
           )) AS km
    FROM home_work_cells
    LEFT JOIN cell_sites h ON h.cgi = home_cgi
    LEFT JOIN cell_sites w ON w.cgi = work_cgi
    WHERE home_cgi IS NOT NULL AND work_cgi IS NOT NULL
)
GROUP BY home_district, work_district
