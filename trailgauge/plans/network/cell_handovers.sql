-- uses: handovers
SELECT cgi, next_cgi, count(*) AS handovers, count(DISTINCT imsi) AS subscribers, count(*) FILTER (is_bounce) AS bounces
FROM handovers
GROUP BY cgi, next_cgi
