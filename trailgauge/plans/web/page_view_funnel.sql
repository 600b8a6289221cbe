-- uses: log_lines
SELECT outcome, count(file_name) AS n, coalesce(sum(bytes), 0)::BIGINT AS bytes_served
FROM (VALUES ('malformed'), ('excluded_request'), ('other_status'), ('robot'), ('page_view')) outcomes(outcome)
LEFT JOIN (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN is_excluded THEN 'excluded_request'
                WHEN status <> 200 THEN 'other_status'
                WHEN is_robot THEN 'robot'
                ELSE 'page_view' END AS outcome
    FROM log_lines
) USING (outcome)
GROUP BY outcome
