"""Structured Streaming jobs over landing folders of sales and restock files."""
