"""Resolve target locations for tables and partitions, and plan the required folder copies."""
