"""Ingestion: publishing requests to the topic and archiving its messages."""
