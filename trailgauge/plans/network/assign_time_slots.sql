-- uses: timed_signals
SELECT imsi, cgi, ts, day, slot FROM timed_signals
