-- uses: impossible_jumps
SELECT imsi, count(*) AS jumps, max(kmh) AS max_kmh, min(ts) AS first_jump_ts FROM impossible_jumps GROUP BY imsi
