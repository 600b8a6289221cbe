-- uses: active_intervals
SELECT imsi, day, cgi, slot, sum(gap_seconds) / 60 AS stay_minutes FROM active_intervals GROUP BY ALL
