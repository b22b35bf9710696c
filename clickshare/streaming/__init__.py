"""Structured Streaming versions of the counting jobs.

Each job keeps its progress and its aggregation state in a checkpoint folder,
so a stop and restart at any point neither loses nor double-counts input:
Structured Streaming replays an unfinished micro-batch and the sinks below are
idempotent per batch.
"""
