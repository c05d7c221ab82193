"""Incremental loads on Structured Streaming: each new log file exactly once."""
