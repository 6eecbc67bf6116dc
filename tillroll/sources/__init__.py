"""Declared schemas, table readers and file writers."""
