"""Permanent deletion of pins."""
