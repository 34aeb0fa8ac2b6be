"""Machine learning models trained on pin text."""
