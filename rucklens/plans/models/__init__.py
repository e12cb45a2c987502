"""Statistical models fitted to the event log."""
