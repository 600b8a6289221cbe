-- Every line of a POS or NET file with its fields. time_text is null for a short line, and ts for a bad time too.
SELECT file_name, arrived_at, line, feed, f[1] AS imsi, f[2] AS imei,
       CASE feed WHEN 'POS' THEN f[4] ELSE f[3] END AS cgi,
       CASE feed WHEN 'POS' THEN f[5] ELSE f[4] END AS time_text,
       CASE feed WHEN 'NET' THEN f[6] END AS url,
       try_strptime(
           regexp_extract(time_text, '^(\d{4}-\d\d-\d\d \d\d?:[0-5]?\d:[0-5]?\d)(\D|$)', 1), '%Y-%m-%d %H:%M:%S'
       ) AS parsed,
       CASE WHEN year(parsed) > 0 THEN parsed END AS ts
FROM (SELECT *, file_name[:3] AS feed, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM signal_lines)
WHERE feed IN ('POS', 'NET')
