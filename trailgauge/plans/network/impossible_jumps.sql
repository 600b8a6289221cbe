-- uses: dedupe_signals
WITH steps AS (
    SELECT imsi, ts, latitude, longitude, epoch(ts - lag(ts) OVER history) AS elapsed,
           lag(latitude) OVER history AS last_latitude, lag(longitude) OVER history AS last_longitude
    FROM dedupe_signals JOIN cell_sites USING (cgi)
    WHERE imsi <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
), measured AS (
    SELECT *,
           2 * 6371 * asin(sqrt(
               sin(radians(latitude - last_latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(last_latitude)) * sin(radians(longitude - last_longitude) / 2) ^ 2
           )) AS km,
           km * 3600 / elapsed AS kmh
    FROM steps
)
SELECT imsi, ts, kmh FROM measured WHERE km > 10 AND kmh > 300
