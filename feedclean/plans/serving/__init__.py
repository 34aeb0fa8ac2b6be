"""Loading and maintaining the serving table."""
