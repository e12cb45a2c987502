"""Datasets for the player dashboard."""
