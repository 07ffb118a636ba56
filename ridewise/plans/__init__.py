"""End-to-end jobs: batch ingestion, core transfer, incremental loads, the
report suite and the command-line entry point."""
