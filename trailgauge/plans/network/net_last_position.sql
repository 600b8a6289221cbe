-- uses: timed_signals
SELECT n.imsi, n.ts, n.cgi,
       CASE WHEN n.ts - p.ts <= INTERVAL 3600 SECOND THEN p.ts END AS pos_ts,
       CASE WHEN pos_ts IS NOT NULL THEN p.cgi END AS pos_cgi,
       pos_cgi = n.cgi AS same_cell
FROM (SELECT DISTINCT imsi, ts, cgi FROM timed_signals WHERE feed = 'NET') n
ASOF LEFT JOIN (SELECT imsi, ts, max(cgi) AS cgi FROM timed_signals WHERE feed = 'POS' GROUP BY imsi, ts) p
    ON n.imsi = p.imsi AND n.ts >= p.ts
