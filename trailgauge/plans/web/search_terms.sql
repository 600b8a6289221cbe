-- uses: log_entries
WITH encoded AS (
    SELECT referrer_host, ip,
           string_split(regexp_extract(split_part(referrer_text, '#', 1), '\?(.*)', 1), '&') AS pieces,
           [piece[3:] FOR piece IN pieces IF starts_with(piece, 'q=')][1] AS raw
    FROM log_entries
    WHERE NOT is_excluded
), decoded AS (
    SELECT *,
           try(url_decode(replace(raw, '+', ' '))) AS phrase,
           translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           trim(regexp_replace(lowered, ' +', ' ', 'g'), ' ') AS term
    FROM encoded
    WHERE regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT referrer_host, term, count(*) AS hits, count(DISTINCT ip) AS ips
FROM decoded
WHERE term <> '' AND NOT contains(term, chr(65533))
GROUP BY referrer_host, term
