-- uses: signal_fields
SELECT feed, imsi, imei, cgi, time_text, url FROM signal_fields WHERE time_text IS NOT NULL
