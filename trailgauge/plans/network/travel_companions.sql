-- uses: handovers
WITH passages AS (
    SELECT DISTINCT imsi, cgi, next_cgi, time_bucket(INTERVAL 5 MINUTE, ts) AS period FROM handovers
)
SELECT a.imsi AS imsi_a, b.imsi AS imsi_b, count(*) AS passages, count(DISTINCT period::DATE) AS days
FROM passages a JOIN passages b USING (cgi, next_cgi, period)
WHERE a.imsi < b.imsi
GROUP BY 1, 2
HAVING count(*) >= 3
