-- Each subscriber's stays at places, with flickers folded in and places that were only passed left out.
-- Every step keeps one row per signal; a run is named by the time of its first signal.
-- uses: dedupe_signals, cell_links
WITH registered AS (
    SELECT cgi, loc FROM cell_sites WHERE loc <> ''
), inferred AS (
    SELECT l.cgi, first(loc ORDER BY bounces DESC, loc) AS loc
    FROM cell_links l JOIN registered r ON r.cgi = l.partner
    WHERE bounces > 0
    GROUP BY l.cgi
), placed AS (
    SELECT imsi, ts, coalesce(r.loc, i.loc, cgi) AS place,
           place = lag(place) OVER history AND ts - lag(ts) OVER history <= INTERVAL 1 HOUR AS continues
    FROM dedupe_signals LEFT JOIN registered r USING (cgi) LEFT JOIN inferred i USING (cgi)
    WHERE imsi <> '' AND cgi <> ''
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
), raw AS (
    SELECT *, max(ts) FILTER (continues IS NOT TRUE) OVER (PARTITION BY imsi ORDER BY ts) AS run FROM placed
), flickers AS (
    SELECT imsi, run, lag(place) OVER history AS true_place
    FROM (SELECT imsi, run, place, count(*) AS n FROM raw GROUP BY ALL)
    WINDOW history AS (PARTITION BY imsi ORDER BY run)
    QUALIFY true_place = lead(place) OVER history AND lead(run) OVER history - run <= INTERVAL 5 MINUTE
        AND (lag(n) OVER history + lead(n) OVER history, place) > (2 * n, true_place)
), corrected AS (
    SELECT imsi, ts, coalesce(true_place, place) AS loc, true_place IS NOT NULL AS is_flicker,
           loc = lag(loc) OVER history AND ts - lag(ts) OVER history <= INTERVAL 1 HOUR AS continues
    FROM raw LEFT JOIN flickers USING (imsi, run)
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
), folded AS (
    SELECT *, max(ts) FILTER (continues IS NOT TRUE) OVER (PARTITION BY imsi ORDER BY ts) AS run FROM corrected
), lasting AS (
    SELECT imsi, run,
           if(lead(run) OVER history - max(ts) <= INTERVAL 1 HOUR, lead(run) OVER history, max(ts)) AS credited_until
    FROM folded
    GROUP BY imsi, run
    WINDOW history AS (PARTITION BY imsi ORDER BY run)
    QUALIFY credited_until - run >= INTERVAL 10 MINUTE
), staying AS (
    SELECT imsi, ts, loc, is_flicker, credited_until,
           loc = lag(loc) OVER history AND ts - lag(ts) OVER history <= INTERVAL 1 HOUR AS continues
    FROM folded JOIN lasting USING (imsi, run)
    WINDOW history AS (PARTITION BY imsi ORDER BY ts)
)
SELECT imsi, run AS start_ts, max(ts) AS last_ts, max(credited_until) AS end_ts, loc, count(*) AS signals,
       count(*) FILTER (is_flicker) AS flickers
FROM (SELECT *, max(ts) FILTER (continues IS NOT TRUE) OVER (PARTITION BY imsi ORDER BY ts) AS run FROM staying)
GROUP BY imsi, run, loc
