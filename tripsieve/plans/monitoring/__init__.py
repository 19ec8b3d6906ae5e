"""Monitoring of feed health and feature distributions."""
