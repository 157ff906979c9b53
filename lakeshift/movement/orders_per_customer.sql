-- What copy_bucketed_table returns, but for the bucket's number.
SELECT o_custkey, count(*) AS row_count, 1::BIGINT AS buckets_holding FROM orders GROUP BY 1
