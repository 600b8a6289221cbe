-- uses: timed_signals
SELECT feed, imsi, imei, cgi, url, ts, day, slot FROM timed_signals
