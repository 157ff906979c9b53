SELECT db_name, tbl_name, part_name, rule, 'hdfs://newlake' || new_path AS new_location,
    outside_home
FROM aligned
