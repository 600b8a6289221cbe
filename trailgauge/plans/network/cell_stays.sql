-- uses: dedupe_signals
WITH marked AS (
    SELECT *, cgi <> lag(cgi) OVER history OR ts - lag(ts) OVER history > INTERVAL 3600 SECOND AS opens
    FROM dedupe_signals
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
)
SELECT imsi, min(ts) AS start_ts, max(ts) AS end_ts, cgi, count(*) AS signals
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY imsi ORDER BY ts) AS stay FROM marked)
GROUP BY imsi, stay, cgi
