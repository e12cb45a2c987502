"""Raw feed decoding and health monitoring."""
