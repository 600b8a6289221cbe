-- uses: address_days
SELECT first_day AS cohort_day, (day - first_day)::INTEGER AS days_later, count(*) AS ips, count(*) / size AS retention
FROM address_days
JOIN (SELECT first_day, count(DISTINCT ip) AS size FROM address_days GROUP BY ALL) USING (first_day)
GROUP BY first_day, day, size
