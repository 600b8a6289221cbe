-- The days on which each address sent anything but robot traffic, and the first of them.
-- uses: timed_requests
SELECT DISTINCT ip, day, min(day) OVER (PARTITION BY ip) AS first_day
FROM timed_requests
WHERE NOT is_robot
