-- uses: signal_fields
SELECT reason, count(file_name) AS n
FROM (VALUES ('LINESKIP'), ('OUTOFTIMESKIP'), ('TIMESKIP'), ('USERSKIP')) reasons(reason)
LEFT JOIN (
    SELECT file_name,
           CASE WHEN time_text IS NULL THEN 'LINESKIP'
                WHEN NOT starts_with(time_text, '2024-03-12') THEN 'OUTOFTIMESKIP'
                WHEN ts IS NULL THEN 'TIMESKIP' END AS reason
    FROM signal_fields
) USING (reason)
GROUP BY reason
