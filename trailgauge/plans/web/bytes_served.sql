-- uses: log_entries
SELECT coalesce(sum(bytes), 0)::BIGINT AS bytes_served FROM log_entries
