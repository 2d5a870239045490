"""Structured Streaming jobs over arriving review files: live monitors and the
incremental refresh of the scored table."""
