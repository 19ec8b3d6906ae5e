"""Maintenance and reporting queries for the lake of scored trips."""
