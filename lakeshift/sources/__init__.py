"""Catalog readers and writers: metastore tables, dumps, snapshots, listings and scripts."""
