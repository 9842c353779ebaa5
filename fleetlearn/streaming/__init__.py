"""Structured Streaming jobs: scoring, link health, status alerts, training batches and rounds."""
