-- uses: log_entries
SELECT count(*) AS page_views FROM log_entries WHERE is_page_view
