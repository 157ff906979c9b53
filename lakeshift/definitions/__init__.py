"""Repair table DDL and rewrite it for the target warehouse."""
