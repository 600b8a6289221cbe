-- uses: timed_visits
SELECT *, next_ts < ts + INTERVAL 12 HOUR AS continuous
FROM (
    SELECT imsi, ts, lead(ts) OVER history AS next_ts, loc, lead(loc) OVER history AS next_loc
    FROM timed_visits
    WINDOW history AS (PARTITION BY imsi ORDER BY ts, loc)
)
WHERE next_ts IS NOT NULL
