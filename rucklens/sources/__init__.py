"""Inputs, the message feed and stored tables."""
