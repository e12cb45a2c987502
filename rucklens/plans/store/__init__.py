"""Warehouse setup, event ingestion and event retrieval."""
