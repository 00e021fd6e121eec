"""Wildlife-observation analytics on Spark.

Incremental ingest of API pages, de-duplicating loads of landed CSV batches, a star schema with
taxon flags and per-observer rolling counts, explorer aggregates and declarative data checks, all
written as DataFrame jobs that handle every observer at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
