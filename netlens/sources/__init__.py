"""Readers for telemetry inputs and table abstractions for job outputs."""
