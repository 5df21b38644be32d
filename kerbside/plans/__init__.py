"""Composed batch jobs: reports, backfills and named runs over a data folder."""
