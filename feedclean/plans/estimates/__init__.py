"""Probabilistic sketches and sampling."""
