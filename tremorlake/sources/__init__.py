"""Readers of the three zones and the feed transport."""
