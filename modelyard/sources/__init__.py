"""Input tables, raw file readers and the store that jobs write to."""
