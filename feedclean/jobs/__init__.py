"""Idempotent batch jobs. The caller supplies each job's topics, archives and tables."""
