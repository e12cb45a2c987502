"""Structured Streaming jobs that keep stored results up to date.

The jobs use no watermarks: late rows update earlier output instead of being dropped, so final
results match the batch operators regardless of arrival order, batch boundaries or restarts.
"""
