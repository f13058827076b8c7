"""Data sources and sinks: input tables, change feeds, stage folders and atomic snapshots."""
