-- uses: session_page_views
SELECT path, count(*) FILTER (number = 1) AS landings, count(*) FILTER (number = pages) AS exits,
       count(*) FILTER (pages = 1) AS lone_views
FROM (
    SELECT path,
           row_number() OVER (PARTITION BY ip, user_agent, session_number ORDER BY ts, path) AS number,
           count(*) OVER (PARTITION BY ip, user_agent, session_number) AS pages
    FROM session_page_views
    WHERE NOT regexp_matches(
        translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.(css|js|png|jpg|gif|ico)$'
    )
)
WHERE number IN (1, pages)
GROUP BY path
