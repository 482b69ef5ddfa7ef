"""Readers for the tables and files the jobs start from."""

from armature.sources.events import read_event_source, scan_event_shards, scan_events
from armature.sources.tables import read_table, table_path

__all__ = [
    "read_event_source",
    "read_table",
    "scan_event_shards",
    "scan_events",
    "table_path",
]
