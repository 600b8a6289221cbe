-- uses: timed_requests
SELECT ip, ts, day, method, path, status, bytes, referrer_host, user_agent, is_robot, is_page_view
FROM timed_requests
