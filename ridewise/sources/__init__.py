"""Readers for feed files and tables, and the writable table store."""
