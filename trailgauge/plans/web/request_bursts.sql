-- uses: timed_requests
SELECT ip, first(ts ORDER BY in_window DESC, ts) AS peak_start, max(in_window) AS peak_requests,
       count(*) AS requests, count(*) FILTER (is_robot) AS robot_requests
FROM (
    SELECT ip, ts, is_robot,
           count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING)
               AS in_window
    FROM timed_requests
)
GROUP BY ip
HAVING peak_requests >= 30
