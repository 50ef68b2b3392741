"""Structured Streaming versions of the jobs: continuous ingest, per-file
validation and routing as notifications arrive, and running aggregates."""
