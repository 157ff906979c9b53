"""Skew-resistant joins, row numbering and graph algorithms."""
