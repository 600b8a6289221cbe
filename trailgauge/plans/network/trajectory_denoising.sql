-- uses: true_stays, impossible_jumps
WITH trips AS (
    SELECT *, lead(start_ts) OVER history AS arrival, lead(loc) OVER history AS next_loc
    FROM true_stays
    WINDOW history AS (PARTITION BY imsi ORDER BY start_ts)
    QUALIFY next_loc <> loc AND arrival - last_ts <= INTERVAL 3 HOUR
)
SELECT imsi, 'stay' AS kind, start_ts, end_ts, loc, NULL AS next_loc,
       date_diff('second', start_ts, end_ts) / 60 AS minutes, signals, flickers
FROM true_stays
UNION ALL
SELECT imsi,
       if(EXISTS (
           FROM impossible_jumps j
           WHERE j.imsi = t.imsi AND ts BETWEEN last_ts - INTERVAL 1 HOUR AND arrival + INTERVAL 1 HOUR
       ), 'impossible_trip', 'trip'),
       last_ts, arrival, loc, next_loc, date_diff('second', last_ts, arrival) / 60, 0, 0
FROM trips t
