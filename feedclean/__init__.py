"""Validate, archive, clean and serve a feed of scraped social-media posts ("pins") with Spark."""
