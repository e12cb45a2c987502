"""Streaming jobs, backfilled from stored inputs."""
