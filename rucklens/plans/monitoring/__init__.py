"""Database server monitoring."""
