"""Readers and writers at the edges of the jobs: landed tables, page files, CSV batches, marks."""
