"""Readers for the telemetry tables and the landed CSV lines, and the output sinks."""
