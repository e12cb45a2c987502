"""Player and team performance across matches."""
