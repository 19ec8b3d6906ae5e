"""Data sources and sinks: tables, topics, the data lake, JSON exports and shared scratch storage."""
