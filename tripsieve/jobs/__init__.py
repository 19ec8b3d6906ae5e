"""Batch jobs: train, publish, backfill, rewrite and import. Each takes DataFrames and output paths."""
