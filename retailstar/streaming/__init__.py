"""Structured Streaming jobs: a continuous fact load, landing-file ingestion, and running
aggregates that stay exact when lines arrive late.

Each job reads files as they land, keeps its progress in a checkpoint folder, and writes
through ``foreachBatch`` sinks that are idempotent per micro-batch id, so a restart after
a stop neither loses nor repeats a line.
"""
