"""Structured Streaming versions of the ingest and of the running reports.

Each stream keeps its progress in a checkpoint folder and writes idempotently per micro-batch, so a
restart from the checkpoint neither loses nor double counts rows.
"""
