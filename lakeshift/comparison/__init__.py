"""Compare source and target schemas, partitions, parameters and files."""
