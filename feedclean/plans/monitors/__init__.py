"""Streaming queries that monitor the topic."""
