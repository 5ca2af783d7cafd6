"""Structured Streaming over landed files: a file source that yields numbered lines,
checkpointed table sinks, and the log and order ingestion jobs."""
