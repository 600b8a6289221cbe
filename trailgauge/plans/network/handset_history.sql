-- uses: timed_signals
WITH marked AS (
    SELECT *, imei <> lag(imei) OVER (PARTITION BY imsi ORDER BY ts) AS opens
    FROM (SELECT imsi, ts, max(imei) AS imei FROM timed_signals WHERE imsi <> '' AND imei <> '' GROUP BY imsi, ts)
)
SELECT imsi, min(ts) AS valid_from, lead(min(ts)) OVER (PARTITION BY imsi ORDER BY period) AS valid_to,
       max(ts) AS last_seen_ts, imei
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY imsi ORDER BY ts) AS period FROM marked)
GROUP BY imsi, period, imei
