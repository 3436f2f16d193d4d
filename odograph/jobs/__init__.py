"""Batch jobs that move data between spools, topics, tables and exports."""
