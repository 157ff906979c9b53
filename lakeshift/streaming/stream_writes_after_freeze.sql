SELECT db_name, tbl_name, make_timestamp(epoch_us(modified_at))::DATE AS write_day,
    count(*) AS file_count, sum(size_bytes)::BIGINT AS data_size, max(modified_at) AS last_write
FROM candidates JOIN files_under ON folder = location
WHERE native AND modified_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY ALL
