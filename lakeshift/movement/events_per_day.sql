-- What copy_clustered_unpartitioned returns while no day has over a million rows.
SELECT ts::DATE AS event_day, count(*) AS row_count, sum(value) AS value_total,
    1::BIGINT AS files_holding
FROM events GROUP BY 1
