"""Isolation forests on Spark, based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008).

Each tree randomly splits a small sample until its rows are isolated. Outliers need fewer splits, so a short
mean path length across trees indicates an anomaly. Scores lie in [-1, 0); lower is more anomalous.
The forest works on any double columns and is independent of the trip schema.
"""
