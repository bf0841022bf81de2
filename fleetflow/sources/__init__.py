"""Readers: stored tables, topics, queues and SQL databases."""
