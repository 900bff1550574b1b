"""Structured Streaming versions of the ingest and Gold jobs.

Every stream checkpoints its progress, so a restart resumes after the last
committed micro-batch; every sink is idempotent per batch (files named by
content, hour partitions replaced whole, or state-backed aggregates), so a
batch replayed after a failure changes nothing.
"""
