"""Batch cleaning and the clean tables it produces."""
