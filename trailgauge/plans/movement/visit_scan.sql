SELECT nullif(split_part(line, '|', 1), '') AS imsi,
       nullif(split_part(line, '|', 2), '') AS "time",
       nullif(split_part(line, '|', 3), '') AS loc
FROM visit_lines
