-- uses: timed_requests
SELECT *, bytes_served / nullif(sum(bytes_served) OVER (), 0) AS byte_share
FROM (
    SELECT lower(regexp_extract(coalesce(path, ''), '\.([A-Za-z0-9]+)$', 1)) AS extension,
           CASE translate(referrer_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               WHEN '' THEN 'direct' WHEN 'www.velmuboard.example' THEN 'own' ELSE 'foreign' END AS origin,
           count(*) AS requests,
           coalesce(sum(bytes), 0)::BIGINT AS bytes_served
    FROM timed_requests
    GROUP BY 1, 2
)
