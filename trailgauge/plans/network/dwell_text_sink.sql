-- uses: dwell_time
SELECT concat_ws('|', imsi, cgi, slot, stay_minutes) AS line FROM dwell_time
