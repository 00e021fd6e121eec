"""Structured Streaming jobs: page-file ingest, running summaries, upserts and the feature mart."""
