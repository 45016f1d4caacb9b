"""Structured Streaming loaders: silver, quarantine, de-duplication, running counts,
latest quotes and per-day leaders.  Every query keeps its progress (and state)
in a checkpoint folder, so a stopped query resumes where it left off."""
