-- uses: true_stays
SELECT imsi, hour_start::DATE AS day,
       CASE WHEN hour(hour_start) < 9 THEN '00-09' WHEN hour(hour_start) < 17 THEN '09-17' ELSE '17-24' END AS slot,
       loc,
       sum(date_diff('second', greatest(start_ts, hour_start), least(end_ts, hour_start + INTERVAL 1 HOUR))) / 60
           AS stay_minutes
FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM true_stays
)
GROUP BY ALL
HAVING stay_minutes > 0
