-- uses: dwell_time_backfill
SELECT * FROM dwell_time_backfill WHERE day = '2024-03-12'
