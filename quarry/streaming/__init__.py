"""Structured Streaming jobs. Each runs named, checkpointed queries whose
sinks are idempotent, so a restart or a replayed micro-batch adds no row."""
