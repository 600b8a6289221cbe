-- uses: signal_scan
SELECT * FROM signal_scan WHERE starts_with(time_text, '2024-03-12')
