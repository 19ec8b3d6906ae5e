"""Training data preparation and forest fitting."""
