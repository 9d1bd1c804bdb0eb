"""Readers and writers: source tables, the lake's layered tables, landing lines."""
