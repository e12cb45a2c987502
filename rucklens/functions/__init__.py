"""Domain rules as Column expressions, shared by batch and streaming jobs."""
