"""Plan, run and validate Hive warehouse migrations with Spark."""
