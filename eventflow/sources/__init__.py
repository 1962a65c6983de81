"""Readers and writers: stored tables, file-backed topics, line files."""
