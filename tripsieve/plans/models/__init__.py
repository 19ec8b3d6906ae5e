"""Scoring and evaluation queries for stored models."""
