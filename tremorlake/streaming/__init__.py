"""Structured Streaming jobs: the raw-zone loader and the live staged
views.  Every query keeps its progress and state in a checkpoint folder,
so it resumes after a stop without loss or repeats."""
