"""Composite jobs: the reports, feeds, backfills and the daily run."""
