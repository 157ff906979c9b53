"""Data movement: copy, repartition, convert and validate tables and files."""
