"""Readers for the log, the province dictionary and a monitor's persisted state."""
