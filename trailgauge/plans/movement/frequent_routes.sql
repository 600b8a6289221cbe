-- uses: timed_visits
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER history >= INTERVAL 12 HOUR, true) AS opens,
           loc <> lag(loc) OVER history AS moved
    FROM (SELECT DISTINCT imsi, ts, loc FROM timed_visits)
    WINDOW history AS (PARTITION BY imsi ORDER BY ts, loc)
), stops AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY imsi ORDER BY ts, loc) AS chain_number
    FROM marked
    WHERE opens OR moved
), ahead AS (
    SELECT imsi,
           list(loc) OVER (PARTITION BY imsi, chain_number ORDER BY ts, loc ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS locs
    FROM stops
)
SELECT array_to_string(locs[:places], '|') AS route, places, count(DISTINCT imsi) AS subscribers, count(*) AS occurrences
FROM (SELECT *, unnest([3, 4, 5]) AS places FROM ahead)
WHERE len(locs) >= places
GROUP BY 1, 2
HAVING subscribers >= 3
