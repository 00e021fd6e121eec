"""Composite jobs: model builds, ingest runs, refreshes, and jobs over a landing folder."""
