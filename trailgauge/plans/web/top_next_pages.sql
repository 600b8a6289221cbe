-- uses: clicks
SELECT path, next_path, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY path) AS probability
FROM clicks
GROUP BY path, next_path
QUALIFY row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, next_path) <= 3
