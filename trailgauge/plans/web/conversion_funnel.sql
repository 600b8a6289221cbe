-- uses: access_log_load
WITH opened AS (
    SELECT DISTINCT ip, user_agent, ts, day,
           CASE WHEN path ^@ '/board-' THEN 1 WHEN path ^@ '/thread-' THEN 2 WHEN path ^@ '/post.php' THEN 3 END AS kind
    FROM access_log_load
    WHERE NOT is_robot AND coalesce(status, 200) < 400
), attempts AS (
    SELECT a.ip, a.user_agent, a.day, coalesce(c.kind, b.kind, 1) AS reached
    FROM opened a
    LEFT JOIN opened b ON b.kind = 2 AND b.ip = a.ip AND b.user_agent = a.user_agent
        AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 30 MINUTE
    LEFT JOIN opened c ON c.kind = 3 AND c.ip = a.ip AND c.user_agent = a.user_agent
        AND c.ts > b.ts AND c.ts <= a.ts + INTERVAL 30 MINUTE
    WHERE a.kind = 1
)
SELECT day, step, count(DISTINCT (ip, user_agent)) FILTER (reached >= step) AS visitors,
       visitors / count(DISTINCT (ip, user_agent)) AS share
FROM attempts, (VALUES (1), (2), (3)) steps(step)
GROUP BY day, step
