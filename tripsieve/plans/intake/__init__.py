"""Trip ingestion and export: decode, validate, assign IDs, import, export and publish."""
