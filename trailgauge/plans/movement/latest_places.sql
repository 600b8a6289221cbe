-- Where each subscriber was last seen.
-- uses: timed_visits
SELECT imsi, loc FROM timed_visits QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY ts DESC, loc DESC) = 1
