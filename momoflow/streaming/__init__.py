"""Incremental and event-time jobs over a folder of landed files."""
