-- uses: referrer_counts
SELECT * FROM referrer_counts ORDER BY referrer_host
