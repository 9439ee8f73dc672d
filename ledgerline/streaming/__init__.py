"""Structured Streaming jobs. They reuse the batch operators on streaming DataFrames and
write through checkpointed sinks, so a restart neither loses nor repeats input."""
