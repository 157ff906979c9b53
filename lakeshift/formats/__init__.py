"""Read and write a table's files according to its DDL, without connecting to a warehouse."""
