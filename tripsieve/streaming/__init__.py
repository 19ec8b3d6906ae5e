"""The streaming detector and the other Structured Streaming jobs over the trip feed."""
