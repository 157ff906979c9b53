SELECT db_name, plan_problem, if(plan_problem IS NULL, 'PLAN', 'GLOBAL') AS origin,
    external_dir, managed_dir, external_home, managed_home
FROM homes
