"""The player and zone marts and their validation checks."""
