"""Readers and writers: project tables, raw telemetry, CSV, JSON and model stores."""

from fleetlearn.sources.tables import load_table, read_telemetry

__all__ = ["load_table", "read_telemetry"]
