"""Data quality checks for the feed, the cleaning pipeline and the data stores."""
