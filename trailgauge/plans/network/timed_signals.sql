-- The signalling records with a real time, each with its day and slot.
-- uses: signal_fields
SELECT *,
       ts::DATE AS day,
       CASE WHEN hour(ts) < 9 THEN '00-09' WHEN hour(ts) < 17 THEN '09-17' ELSE '17-24' END AS slot,
       arrived_at BETWEEN ts AND ts + INTERVAL 48 HOUR AS on_time
FROM signal_fields
WHERE ts IS NOT NULL
