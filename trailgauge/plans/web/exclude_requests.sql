-- uses: access_log_scan
SELECT * FROM access_log_scan
WHERE NOT regexp_matches(request, 'ctp080113|popwin_js')
