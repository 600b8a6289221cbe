-- uses: referrer_counts
SELECT referrer_host || chr(9) || hits AS line FROM referrer_counts
