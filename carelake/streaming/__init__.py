"""Structured Streaming: bronze ingest of arriving CSV files and continuously maintained summaries."""
