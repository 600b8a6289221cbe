-- The well-formed log lines, with their referring host and whether they are page views.
-- uses: log_lines, url_pattern
SELECT *,
       trim(referrer, '"') AS referrer_text,
       CASE WHEN referrer_text = '-' THEN ''
            WHEN regexp_matches(referrer_text, (FROM url_pattern))
                THEN regexp_extract(referrer_text, (FROM url_pattern), 1)
            ELSE referrer_text END AS referrer_host,
       NOT is_excluded AND (status IS NULL OR status = 200) AND NOT is_robot AS is_page_view
FROM log_lines
WHERE well_formed
