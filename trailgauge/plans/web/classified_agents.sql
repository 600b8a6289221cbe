-- uses: log_entries
SELECT user_agent, agent_type, agent_family
FROM (SELECT DISTINCT user_agent FROM log_entries)
JOIN agent_rules ON needle <> '' AND contains(
    translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(needle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
QUALIFY row_number() OVER (PARTITION BY user_agent ORDER BY precedence NULLS LAST, rule_id) = 1
