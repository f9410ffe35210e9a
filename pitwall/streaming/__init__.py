"""Structured Streaming jobs: topic ingestion, the incremental load rollup and a live mart."""
