"""Structured Streaming ingestion of feed batches and the aggregates kept
current while the feed arrives."""
