"""Incremental jobs on Structured Streaming: landed files in, upserted tables out."""
