-- uses: timed_visits
WITH seen AS (
    SELECT DISTINCT imsi, ts, loc, ts::DATE AS day, isodow(ts) > 5 AS weekend FROM timed_visits
), habits AS (
    SELECT imsi, weekend, hour(ts) AS start_hour, loc, count(*) / any_value(days) AS share
    FROM (SELECT *, count(DISTINCT day) OVER (PARTITION BY imsi, weekend) AS days FROM seen)
    GROUP BY imsi, weekend, start_hour, loc
    QUALIFY row_number() OVER (PARTITION BY imsi, weekend, start_hour ORDER BY count(*) DESC, loc) = 1
), expected AS (
    SELECT imsi, day + to_hours(start_hour) AS ts, loc, share
    FROM habits JOIN (SELECT DISTINCT imsi, weekend, day FROM seen) USING (imsi, weekend)
    WHERE share > 0.5
)
FROM expected ANTI JOIN seen USING (imsi, ts)
