"""Structured Streaming jobs: the monitor and the tables maintained alongside it."""
