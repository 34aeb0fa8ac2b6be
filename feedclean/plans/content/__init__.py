"""Pin content and audience analytics."""
