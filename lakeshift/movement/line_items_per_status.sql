-- What copy_partitions_spread returns for a table smaller than one file, but for that size.
SELECT l_returnflag, l_linestatus, count(*) AS row_count, sum(l_quantity) AS quantity_total,
    -1::BIGINT AS ratio, 1::BIGINT AS file_count
FROM lineitem GROUP BY 1, 2
