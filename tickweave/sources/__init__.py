"""Readers and writers for input tables, feed files, the topic and stored results."""
