"""Readers and writers: message topic, settlement files and path-based tables."""
