-- uses: trajectory_denoising
SELECT loc, next_loc, hour(end_ts)::INTEGER AS arrival_hour, count(*) AS trips, count(DISTINCT imsi) AS subscribers,
       avg(minutes) AS mean_minutes
FROM trajectory_denoising
WHERE kind = 'trip'
GROUP BY ALL
