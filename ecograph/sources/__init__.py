"""Declared schemas, table readers and graph-table sinks."""
