-- uses: address_days
SELECT d.day,
       count(*) FILTER (a.day = d.day) AS daily_ips,
       count(DISTINCT ip) AS weekly_ips,
       count(*) FILTER (first_day = d.day) AS new_ips
FROM (SELECT DISTINCT day FROM address_days) d
JOIN address_days a ON a.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day
