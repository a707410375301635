"""Queries bound to a folder of tables: each takes (spark, base) and returns a DataFrame."""
