"""Structured Streaming jobs: log ingest, windowed usage and streaming billing."""
