-- uses: log_entries, url_pattern
SELECT CASE WHEN regexp_matches(rest, (FROM url_pattern)) THEN regexp_extract(rest, (FROM url_pattern), 1)
            ELSE rest END AS referrer_host,
       count(*) AS hits
FROM (SELECT regexp_extract(referrer, '^.(.*)..$', 1) AS rest FROM log_entries WHERE NOT is_excluded)
GROUP BY 1
