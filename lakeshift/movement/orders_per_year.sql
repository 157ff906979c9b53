-- What copy_partitions_sorted returns while each year fits one file, but for its byte count.
SELECT year(o_orderdate)::INT AS order_year, count(*) AS row_count,
    sum(o_totalprice) AS price_total, 1::BIGINT AS file_count
FROM orders GROUP BY 1
