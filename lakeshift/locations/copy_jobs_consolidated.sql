SELECT db_name, target_dir, count(*) AS source_count, min(source_parent) AS first_source,
    if(source_count > 1, target_dir,
        'hdfs://newlake' || regexp_replace(target_dir[15:], '/?[^/]*$', '')) AS copy_to,
    source_count > 1 OR contains(first_source, '://') AND NOT first_source ^@ 'hdfs://'
        AS skip_checksum
FROM (SELECT db_name, source_parent, min(target) AS target_dir FROM copy_items GROUP BY ALL)
GROUP BY db_name, target_dir
