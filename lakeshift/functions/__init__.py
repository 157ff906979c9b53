"""Column functions for locations, partition names, DDL and SQL statements.

All are built from native Spark expressions; none uses a Python UDF.
"""
