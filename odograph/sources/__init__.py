"""Readers and writers: tables, topics, databases, logs and track files."""
