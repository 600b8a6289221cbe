-- uses: log_entries
WITH numbered AS (
    SELECT DISTINCT ip, [try_cast(octet AS BIGINT) FOR octet IN string_split(ip, '.')] AS o
    FROM log_entries
    WHERE regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
), located AS (
    SELECT ip, area AS block_area
    FROM numbered
    JOIN ip_blocks ON ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN first_ip AND last_ip
    WHERE list_max(o) <= 255
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY last_ip::HUGEINT - first_ip, block_id) = 1
)
SELECT coalesce(block_area, '') AS area,
       count(*) AS requests,
       count(*) FILTER (is_page_view) AS page_views,
       count(DISTINCT ip) FILTER (NOT is_robot) AS unique_ips,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_served
FROM log_entries LEFT JOIN located USING (ip)
GROUP BY 1
