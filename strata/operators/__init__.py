"""Reusable DataFrame -> DataFrame operators (dedup, ranking, keys, merge, SCD)."""
