-- Each step from one page to the next within a session.
-- uses: timed_requests
SELECT path, lead(path) OVER visitor AS next_path, date_diff('second', ts, lead(ts) OVER visitor) AS seconds
FROM timed_requests
WHERE is_page_view AND NOT regexp_matches(
    translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.(css|js|png|jpg|gif|ico)$'
)
WINDOW visitor AS (PARTITION BY ip, user_agent ORDER BY ts, path)
QUALIFY seconds <= 1800
