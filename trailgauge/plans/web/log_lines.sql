-- Every access-log line with its nine fields, which are empty unless the line is well formed.
SELECT file_name, arrived_at, f.whole <> '' AS well_formed,
       f.ip, f.ident, f.auth_user, f.time_local, f.request,
       CASE WHEN f.status <> '-' THEN try_cast(f.status AS INTEGER) END AS status,
       CASE WHEN f.bytes <> '-' THEN try_cast(f.bytes AS BIGINT) END AS bytes,
       f.referrer, f.user_agent,
       contains(f.request, 'ctp080113') OR contains(f.request, 'popwin_js') AS is_excluded,
       regexp_matches(f.user_agent, '[Bb][Oo][Tt]|[Ss][Pp][Ii][Dd][Ee][Rr]|[Cc][Rr][Aa][Ww][Ll]|[Ss][Ll][Uu][Rr][Pp]')
           AS is_robot
FROM (
    SELECT *,
           regexp_extract(
               coalesce(line, ''),
               '^(([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) ([^ "]*|"[^"]*") (-|[0-9]*) (-|[0-9]*) ([^ "]*|"[^"]*") ([^ "]*|"[^"]*"))$',
               ['whole', 'ip', 'ident', 'auth_user', 'time_local', 'request', 'status', 'bytes',
                'referrer', 'user_agent']
           ) AS f
    FROM access_lines
)
