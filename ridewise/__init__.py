"""Spark-native ingestion and analytics for ride-booking feeds.

The package reads raw booking feeds (CSV files, JSON-lines files or a table of
feed rows), quarantines rows that break the business rules, standardises and
deduplicates the rest, normalises them into a ten-table core model, and answers
revenue, status, cancellation, distance and correlation reports plus the
dashboard's filtered views. Every step is a DataFrame transformation, so Spark
plans, partitions and distributes the work.
"""

__all__ = ["schemas"]
