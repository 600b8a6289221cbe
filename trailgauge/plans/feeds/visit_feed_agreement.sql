-- uses: dwell_to_visits, timed_visits
SELECT ts, count(*) AS derived, count(is_confirmed) AS comparable, count(*) FILTER (is_confirmed) AS confirmed,
       confirmed / nullif(comparable, 0) AS agreement
FROM (
    SELECT ts, (SELECT bool_or(v.loc = d.loc) FROM timed_visits v WHERE v.imsi = d.imsi AND v.ts = d.ts) AS is_confirmed
    FROM (SELECT imsi, strptime(time_text[:13], '%Y-%m-%d %H') AS ts, loc FROM dwell_to_visits) d
)
GROUP BY ts
