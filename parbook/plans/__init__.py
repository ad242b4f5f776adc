"""Composed jobs: the loan report and its views, ingest, export and rate-table upkeep."""
