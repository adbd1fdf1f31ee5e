"""Data sources: archived tables, message topics, replays and plain text files."""
