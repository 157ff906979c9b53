"""Migration inventory: the tables in scope, their sizes and their dependencies."""
