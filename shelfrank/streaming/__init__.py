"""Structured Streaming: tables updated incrementally from the event stream, and streaming CSV ingestion."""
