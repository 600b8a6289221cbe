-- uses: timed_signals, url_pattern
WITH accesses AS (
    SELECT coalesce(district, '') AS district, slot, imsi,
           translate(
               CASE WHEN regexp_matches(url, (FROM url_pattern)) THEN regexp_extract(url, (FROM url_pattern), 1)
                    ELSE url END,
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host
    FROM timed_signals LEFT JOIN cell_sites USING (cgi)
    WHERE feed = 'NET' AND url <> ''
)
SELECT district, slot,
       (row_number() OVER (
           PARTITION BY district, slot ORDER BY count(DISTINCT imsi) DESC, count(*) DESC, host
       ))::INTEGER AS host_rank,
       host, count(DISTINCT imsi) AS subscribers, count(*) AS accesses
FROM accesses
GROUP BY district, slot, host
QUALIFY host_rank <= 5
