-- uses: access_log_scan
SELECT * FROM access_log_scan
WHERE status IS NULL OR status = 200
