-- The number present can only rise when someone arrives, so it is counted at each arrival.
-- uses: active_intervals
SELECT a.cgi, a.day, count(DISTINCT b.imsi) AS peak_subscribers, a.ts AS peak_ts
FROM active_intervals a
JOIN active_intervals b ON a.cgi = b.cgi AND a.day = b.day AND b.ts <= a.ts AND a.ts < b.ts + to_seconds(b.gap_seconds)
GROUP BY a.cgi, a.day, a.ts
QUALIFY row_number() OVER (PARTITION BY a.cgi, a.day ORDER BY peak_subscribers DESC, a.ts) = 1
