"""Queries that run streaming jobs to the end of an archived topic."""
