"""Structured Streaming versions of the ingest, Gold and windowed jobs.

Every stream keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any time without losing or repeating input. Sinks are either
the exactly-once file sink or ``foreachBatch`` writers that are idempotent per
batch id.
"""
