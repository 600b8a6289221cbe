-- The handovers between two cells, both directions together, listed from each end.
-- uses: handovers
SELECT cgi, partner, count(*) AS handovers, count(*) FILTER (is_bounce) AS bounces
FROM (
    SELECT cgi, next_cgi AS partner, is_bounce FROM handovers
    UNION ALL
    SELECT next_cgi, cgi, is_bounce FROM handovers
)
GROUP BY cgi, partner
