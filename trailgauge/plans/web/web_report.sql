-- uses: page_views, unique_ips, bytes_served, kpi_text_sink
SELECT 'page_views' AS report, chr(9) || page_views AS line FROM page_views
UNION ALL SELECT 'unique_ips', chr(9) || unique_ips FROM unique_ips
UNION ALL SELECT 'bytes_served', chr(9) || bytes_served FROM bytes_served
UNION ALL SELECT 'referrers', line FROM kpi_text_sink
