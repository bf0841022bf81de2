"""Structured Streaming jobs: the alarm, relay and ingest jobs on live input,
with their state and output kept in checkpointed, exactly-once sinks."""
