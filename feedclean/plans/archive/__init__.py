"""Plans for reading and maintaining the raw archive."""
