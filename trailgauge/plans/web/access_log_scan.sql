-- uses: log_entries
SELECT ip, ident, auth_user, time_local, request, status, bytes, referrer, user_agent
FROM log_entries
