-- uses: timed_visits
SELECT imsi, ts, loc FROM timed_visits
