-- uses: timed_signals
SELECT imsi, ts, max(cgi) AS cgi, count(*) AS records, count(DISTINCT cgi) AS cells FROM timed_signals GROUP BY imsi, ts
