"""Scans and sinks: tables, landed frames and archives, the ping store and
versioned publishing of marts and timetable snapshots."""
