"""Structured Streaming jobs over message logs: decoding, de-duplication, event-time windows and
checkpointed table, file and message sinks."""
