"""Evaluate, inspect and improve trip anomaly detectors."""
