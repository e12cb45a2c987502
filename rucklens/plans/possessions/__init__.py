"""Possessions derived from the event log."""
