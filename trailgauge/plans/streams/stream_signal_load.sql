-- uses: timed_signals
SELECT DISTINCT feed, imsi, imei, cgi, url, ts, day, slot FROM timed_signals WHERE on_time
