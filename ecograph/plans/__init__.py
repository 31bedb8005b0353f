"""Composite jobs (build, embed) and the named queries over the raw tables."""
